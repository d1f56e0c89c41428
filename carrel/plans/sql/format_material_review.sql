WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT i.item_id, i.assigned_branch_id AS branch_id, b.bib_id, b.format_id, f.description AS format_name,
       i.material_type_id, m.description AS material_type, i.collection_id, c.description AS collection,
       i.shelf_location_id, s.description AS shelf_location
FROM item_records i
JOIN bibs b ON b.bib_id = i.bib_id
JOIN codes f ON f.code_table = 'format' AND f.code_id = b.format_id
JOIN codes m ON m.code_table = 'material_type' AND m.code_id = i.material_type_id
JOIN codes c ON c.code_table = 'collection' AND c.code_id = i.collection_id
JOIN code_tables s
  ON s.code_table = 'shelf_location' AND s.scope_id = i.assigned_branch_id AND s.code_id = i.shelf_location_id
WHERE i.material_type_id = 1 AND b.format_id = 49
  AND b.creation_date BETWEEN '2024-12-15 12:00:00' AND '2025-01-15 12:00:00'
