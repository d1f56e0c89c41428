WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT p.organization_id AS patron_branch_id, o.name AS owning_library, c.description AS collection,
       shelf.description AS shelf_location, left(i.call_number, 255) AS call_number,
       left(i.barcode, 20) AS item_barcode, s.short_name AS item_status, left(b.browse_title, 255) AS title,
       left(b.browse_author, 255) AS author, strftime(i.loan_due_date, '%Y-%m-%d') AS due_date,
       p.patron_first_last_name AS patron_name, p.phone_voice1 AS phone1, p.phone_voice2 AS phone2,
       p.email_address AS email, left(p.barcode, 20) AS patron_barcode
FROM item_records i
JOIN patrons p ON p.patron_id = i.loan_patron_id
JOIN bibs b ON b.bib_id = i.bib_id
JOIN organizations o ON o.organization_id = i.assigned_branch_id
JOIN codes s ON s.code_table = 'item_status' AND s.code_id = i.item_status_id
JOIN codes c ON c.code_table = 'collection' AND c.code_id = i.collection_id
JOIN code_tables shelf ON shelf.code_table = 'shelf_location' AND shelf.scope_id = i.assigned_branch_id
 AND shelf.code_id = i.shelf_location_id
WHERE i.loan_due_date >= '2024-12-30'
