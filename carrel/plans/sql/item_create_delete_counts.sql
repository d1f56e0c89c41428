SELECT organization_id AS branch_id, transaction_type_id, description AS event_type,
       count(DISTINCT transaction_id) AS events
FROM transaction_headers
JOIN code_tables ON code_table = 'transaction_type' AND scope_id IS NULL AND code_id = transaction_type_id
WHERE transaction_type_id IN (3007, 3008) AND year(tran_client_date) = 2024
GROUP BY ALL
