SELECT o.organization_id AS branch_id, o.name AS branch_name, count(DISTINCT b.bib_id) AS total
FROM item_records i
JOIN bibs b ON b.bib_id = i.bib_id AND b.record_status_id = 1
JOIN organizations o ON o.organization_id = i.assigned_branch_id
GROUP BY ALL
