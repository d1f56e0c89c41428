WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT o.name AS branch_name, left(i.barcode, 20) AS item_barcode, s.short_name AS item_status,
       left(b.browse_title, 255) AS title, left(b.browse_author, 255) AS author,
       strftime(i.loan_due_date, '%Y-%m-%d') AS due_date, p.patron_first_last_name AS patron_name,
       p.phone_voice1 AS phone1, p.phone_voice2 AS phone2, p.email_address AS email,
       left(p.barcode, 20) AS patron_barcode
FROM item_records i
JOIN patrons p ON p.patron_id = i.loan_patron_id
JOIN bibs b ON b.bib_id = i.bib_id
JOIN organizations o ON o.organization_id = p.organization_id
JOIN codes s ON s.code_table = 'item_status' AND s.code_id = i.item_status_id
JOIN codes d ON d.code_table = 'delivery_option' AND d.code_id = p.delivery_option_id
WHERE i.loan_due_date BETWEEN '2024-11-15 12:00:00' AND '2025-01-15 12:00:00'
