SELECT i.assigned_branch_id AS branch_id, o.display_name AS branch_display_name, b.bib_id, i.item_id, i.barcode,
       b.browse_title AS title, i.call_number, i.record_status_id
FROM item_records i
JOIN bibs b ON b.bib_id = i.bib_id
JOIN organizations o ON o.organization_id = i.assigned_branch_id
