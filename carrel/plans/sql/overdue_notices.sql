SELECT n.reporting_org_id, p.patron_id, left(i.barcode, 20) AS item_barcode, left(b.browse_title, 255) AS title,
       strftime(i.loan_due_date, '%Y-%m-%d') AS due_date, i.item_id, i.loan_renewals AS renewals, b.bib_id,
       i.renewal_limit, n.notification_type_id, d.description AS notice_method, o.name AS branch_name,
       left(p.barcode, 20) AS patron_barcode, p.patron_first_last_name AS patron_name,
       p.phone_voice1 AS phone1, p.phone_voice2 AS phone2
FROM notices n
JOIN item_records i ON i.item_id = n.item_id AND i.loan_patron_id = n.patron_id
JOIN patrons p ON p.patron_id = n.patron_id
JOIN bibs b ON b.bib_id = i.bib_id
JOIN organizations o ON o.organization_id = p.organization_id
JOIN code_tables d ON d.code_table = 'delivery_option' AND d.scope_id IS NULL AND d.code_id = p.delivery_option_id
WHERE n.notification_type_id IN (1, 12, 13) AND n.creation_date > '2025-01-14 12:00:00'
