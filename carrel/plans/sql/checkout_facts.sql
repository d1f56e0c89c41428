SELECT h.organization_id AS branch_id, here.name AS branch_name, h.tran_client_date AS event_time,
       h.transaction_type_id, h.transaction_id, a7.num_value AS patron_code_id, code.description AS patron_code,
       a123.num_value AS patron_branch_id, home.name AS patron_branch,
       a125.num_value AS item_branch_id, lender.name AS item_branch,
       a38.num_value AS item_id, a60.num_value AS statistical_code_id
FROM transaction_headers h
JOIN transaction_details a7 ON a7.transaction_id = h.transaction_id AND a7.transaction_subtype_id = 7
JOIN transaction_details a38 ON a38.transaction_id = h.transaction_id AND a38.transaction_subtype_id = 38
JOIN transaction_details a60 ON a60.transaction_id = h.transaction_id AND a60.transaction_subtype_id = 60
JOIN transaction_details a123 ON a123.transaction_id = h.transaction_id AND a123.transaction_subtype_id = 123
JOIN transaction_details a125 ON a125.transaction_id = h.transaction_id AND a125.transaction_subtype_id = 125
JOIN organizations here ON here.organization_id = h.organization_id
JOIN organizations home ON home.organization_id = a123.num_value
JOIN organizations lender ON lender.organization_id = a125.num_value
JOIN code_tables code ON code.code_table = 'patron_code' AND code.scope_id IS NULL AND code.code_id = a7.num_value
WHERE h.transaction_type_id = 6001 AND h.tran_client_date >= '2024-07-01' AND h.tran_client_date < '2025-01-01'
