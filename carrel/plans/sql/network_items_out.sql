SELECT i.item_id, o.name AS owning_library, i.call_number, i.barcode AS item_barcode, b.browse_title AS title,
       r.patron_agency_code || '-' || coalesce(r.patron_home_library, '*Not Supplied*') AS home_library,
       i.loan_due_date::DATE AS due_date
FROM requests r
JOIN item_records i ON i.item_id = r.item_id
JOIN bibs b ON b.bib_id = i.bib_id
JOIN organizations o ON o.organization_id = i.assigned_branch_id
WHERE r.request_kind = 'hold' AND r.status_id = 17 AND r.is_network AND NOT r.is_local
  AND i.loan_patron_id IS NOT NULL
