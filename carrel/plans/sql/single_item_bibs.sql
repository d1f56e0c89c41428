WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT b.bib_id, b.creation_date, staff.description AS creator, copies.item_count, f.description AS format_name,
       f.code_id IS NOT NULL AS format_known, b.browse_author AS author, b.browse_title AS title
FROM bibs b
JOIN (SELECT bib_id, count(*) AS item_count FROM item_records GROUP BY ALL) copies USING (bib_id)
LEFT JOIN codes staff ON staff.code_table = 'staff_user' AND staff.code_id = b.creator_id
LEFT JOIN codes f ON f.code_table = 'format' AND f.code_id = b.format_id
WHERE NOT b.ill_flag AND year(b.creation_date) = 2024 AND copies.item_count = 1
