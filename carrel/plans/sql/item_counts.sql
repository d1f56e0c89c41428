SELECT name AS branch_name, description AS statistical_code, count(*) AS total
FROM item_records
JOIN organizations ON organization_id = assigned_branch_id
JOIN code_tables ON code_table = 'statistical_code' AND scope_id = assigned_branch_id AND code_id = statistical_code_id
WHERE record_status_id = 1 AND NOT ill_flag AND item_status_id NOT IN (7, 10, 11)
GROUP BY ALL
