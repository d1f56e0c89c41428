WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT c.description AS collection, i.material_type_id, m.description AS material_type, count(*) AS item_count
FROM item_records i
JOIN codes c ON c.code_table = 'collection' AND c.code_id = i.collection_id
JOIN codes m ON m.code_table = 'material_type' AND m.code_id = i.material_type_id
GROUP BY ALL
