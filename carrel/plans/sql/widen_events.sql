SELECT h.transaction_id, h.tran_client_date AS event_time, h.organization_id AS branch_id,
       a7.num_value AS patron_code_id, a38.num_value AS item_id, a296.num_value AS shelf_location_id
FROM transaction_headers h
JOIN transaction_details a7 ON a7.transaction_id = h.transaction_id AND a7.transaction_subtype_id = 7
JOIN transaction_details a38 ON a38.transaction_id = h.transaction_id AND a38.transaction_subtype_id = 38
LEFT JOIN transaction_details a296 ON a296.transaction_id = h.transaction_id AND a296.transaction_subtype_id = 296
WHERE h.transaction_type_id = 6001
