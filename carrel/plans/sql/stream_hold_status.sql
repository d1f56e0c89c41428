WITH history AS (
    SELECT DISTINCT a233.num_value AS hold_id, h.transaction_id, h.transaction_type_id, h.tran_client_date
    FROM transaction_headers h
    JOIN transaction_details a233 ON a233.transaction_id = h.transaction_id AND a233.transaction_subtype_id = 233
    WHERE (h.transaction_type_id BETWEEN 6005 AND 6013 OR h.transaction_type_id BETWEEN 6051 AND 6054
           OR h.transaction_type_id IN (6039, 6058))
      AND h.tran_client_date IS NOT NULL AND a233.num_value IS NOT NULL
)
SELECT hold_id, transaction_id AS last_transaction_id, transaction_type_id AS last_type_id,
       tran_client_date AS last_time, min(tran_client_date) OVER (PARTITION BY hold_id) AS first_time,
       count(*) OVER (PARTITION BY hold_id) AS events
FROM history
QUALIFY row_number() OVER (PARTITION BY hold_id ORDER BY tran_client_date DESC, transaction_id DESC) = 1
