WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT h.tran_client_date AS event_time, a233.num_value AS hold_id, kind.description AS hold_action,
       h.user_id, staff.description AS user_name, b.bib_id, b.browse_title AS title,
       a38.num_value AS item_id, i.barcode AS item_barcode, pickup.name AS pickup_branch,
       p.patron_id, p.patron_full_name AS patron_name, home.name AS patron_branch, p.barcode AS patron_barcode
FROM transaction_headers h
JOIN transaction_details a6 ON a6.transaction_id = h.transaction_id AND a6.transaction_subtype_id = 6
JOIN transaction_details a36 ON a36.transaction_id = h.transaction_id AND a36.transaction_subtype_id = 36
JOIN transaction_details a38 ON a38.transaction_id = h.transaction_id AND a38.transaction_subtype_id = 38
JOIN transaction_details a130 ON a130.transaction_id = h.transaction_id AND a130.transaction_subtype_id = 130
JOIN transaction_details a233 ON a233.transaction_id = h.transaction_id AND a233.transaction_subtype_id = 233
JOIN codes kind ON kind.code_table = 'transaction_type' AND kind.code_id = h.transaction_type_id
JOIN codes staff ON staff.code_table = 'staff_user' AND staff.code_id = h.user_id
JOIN bibs b ON b.bib_id = a36.num_value
JOIN patrons p ON p.patron_id = a6.num_value
JOIN organizations home ON home.organization_id = p.organization_id
LEFT JOIN item_records i ON i.item_id = a38.num_value
LEFT JOIN organizations pickup ON pickup.organization_id = a130.num_value
WHERE h.transaction_type_id IN (6005, 6009, 6013, 6058) AND year(h.tran_client_date) = 2024
