SELECT p.patron_id, p.barcode, p.patron_first_last_name AS patron_name,
       strftime(p.registration_date, '%m/%d/%Y') AS registered, o.name AS branch_name, c.description AS patron_code
FROM patrons p
JOIN organizations o USING (organization_id)
JOIN code_tables c ON c.code_table = 'patron_code' AND c.scope_id IS NULL AND c.code_id = p.patron_code_id
WHERE strftime(p.registration_date, '%Y%m') = '202412' AND p.patron_code_id NOT BETWEEN 8 AND 12
