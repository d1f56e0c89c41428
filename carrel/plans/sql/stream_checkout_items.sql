SELECT DISTINCT h.transaction_id, a38.num_value AS item_id, h.tran_client_date AS event_time,
       h.organization_id AS branch_id, i.bib_id
FROM transaction_headers h
JOIN transaction_details a38 ON a38.transaction_id = h.transaction_id AND a38.transaction_subtype_id = 38
LEFT JOIN item_records i ON i.item_id = a38.num_value
WHERE h.transaction_type_id = 6001 AND a38.num_value IS NOT NULL
