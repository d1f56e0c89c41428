SELECT p.patron_id, p.barcode, p.patron_first_last_name AS patron_name,
       strftime(p.registration_date, '%Y-%m-%d %H:%M:%S') AS registered, o.name AS branch_name,
       c.description AS patron_code, p.lifetime_circ_count
FROM patrons p
JOIN organizations o USING (organization_id)
JOIN code_tables c ON c.code_table = 'patron_code' AND c.scope_id IS NULL AND c.code_id = p.patron_code_id
WHERE p.registration_date <= '2025-01-01 12:00:00'
ORDER BY p.lifetime_circ_count DESC NULLS LAST, p.registration_date, o.name NULLS FIRST, p.patron_id
LIMIT 100
