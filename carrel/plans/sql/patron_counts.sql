SELECT name AS branch_name, description AS patron_code, count(*) AS total
FROM patrons
JOIN organizations USING (organization_id)
JOIN code_tables ON code_table = 'patron_code' AND scope_id IS NULL AND code_id = patron_code_id
WHERE record_status_id = 1 AND expiration_date >= '2022-01-15'
GROUP BY ALL
