SELECT name AS branch_name, description AS shelf_location, count(*) AS total
FROM item_records
JOIN organizations ON organization_id = assigned_branch_id
LEFT JOIN code_tables ON code_table = 'shelf_location' AND scope_id = assigned_branch_id AND code_id = shelf_location_id
WHERE record_status_id = 1 AND NOT ill_flag AND assigned_branch_id NOT IN (24, 39)
GROUP BY ALL
