SELECT DISTINCT h.organization_id AS branch_id, here.name AS branch_name, h.tran_client_date AS event_time,
       h.transaction_type_id, h.transaction_id, a7.num_value AS patron_code_id, code.description AS patron_code
FROM transaction_headers h
JOIN transaction_details a7 ON a7.transaction_id = h.transaction_id AND a7.transaction_subtype_id = 7
JOIN organizations here ON here.organization_id = h.organization_id AND here.organization_code_id = 3
JOIN code_tables code ON code.code_table = 'patron_code' AND code.scope_id IS NULL AND code.code_id = a7.num_value
WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024
