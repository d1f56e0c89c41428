WITH cards AS (SELECT *, strftime(addr_check_date, '%m/%d/%Y') AS check_date FROM patrons)
SELECT 'expired' AS selection, patron_id, check_date FROM cards WHERE expiration_date <= '2020-05-31'
UNION ALL
SELECT 'registered_with_account', patron_id, check_date
FROM cards
WHERE year(registration_date) = 2024 AND list_contains(account_branch_ids, 21)
UNION ALL
SELECT 'updated', patron_id, check_date FROM cards WHERE year(update_date) = 2024
