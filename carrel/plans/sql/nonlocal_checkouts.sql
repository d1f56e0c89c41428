SELECT i.assigned_branch_id AS branch_id, o.name AS branch_name, i.item_status_id, s.description AS item_status,
       i.record_status_id, count(*) AS item_count
FROM item_records i
JOIN organizations o ON o.organization_id = i.assigned_branch_id
JOIN code_tables s ON s.code_table = 'item_status' AND s.scope_id IS NULL AND s.code_id = i.item_status_id
WHERE i.item_status_id = 2 AND i.assigned_branch_id <> i.loaning_org_id
GROUP BY ALL
