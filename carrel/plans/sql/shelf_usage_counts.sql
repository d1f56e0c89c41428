SELECT 'id' AS grouped_by, shelf_location_id, NULL::VARCHAR AS shelf_location, count(*) AS item_count
FROM item_records
GROUP BY shelf_location_id
UNION ALL
SELECT 'name', shelf_location_id, description, count(*)
FROM item_records
JOIN code_tables ON code_table = 'shelf_location' AND scope_id = assigned_branch_id AND code_id = shelf_location_id
GROUP BY shelf_location_id, description
