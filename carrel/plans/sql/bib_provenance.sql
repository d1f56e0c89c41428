WITH staff AS (SELECT code_id, description FROM code_tables WHERE code_table = 'staff_user' AND scope_id IS NULL)
SELECT b.bib_id, b.modifier_id, m.description AS modifier, b.creator_id, c.description AS creator,
       b.browse_title AS title, b.browse_author AS author, b.modification_date, b.creation_date,
       b.modified_by_authority_job, b.imported_date, b.imported_file_name
FROM bibs b
LEFT JOIN staff m ON m.code_id = b.modifier_id
LEFT JOIN staff c ON c.code_id = b.creator_id
