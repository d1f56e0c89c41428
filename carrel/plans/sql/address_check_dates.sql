SELECT patron_id, strftime(addr_check_date, '%m/%d/%Y') AS check_date
FROM patrons
WHERE addr_check_date <> '2099-12-31'
