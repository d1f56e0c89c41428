SELECT i.item_id, i.item_status_date, concat(i.item_status_id, '--', s.short_name) AS status_label,
       i.assigned_branch_id, assigned.name AS assigned_branch, i.loaning_org_id, borrower.name AS borrowing_branch,
       i.in_transit_sent_branch_id, sender.name AS sending_branch
FROM item_records i
JOIN code_tables s ON s.code_table = 'item_status' AND s.scope_id IS NULL AND s.code_id = i.item_status_id
JOIN organizations assigned ON assigned.organization_id = i.assigned_branch_id
JOIN organizations borrower ON borrower.organization_id = i.loaning_org_id
JOIN organizations sender ON sender.organization_id = i.in_transit_sent_branch_id
WHERE i.item_status_id IN (5, 6) AND year(i.item_status_date) = 2024
