WITH followed AS (
    SELECT *, lead(transaction_id) OVER (PARTITION BY user_id, workstation_id
                                         ORDER BY transaction_date, transaction_id) AS next_id
    FROM transaction_headers
    WHERE transaction_type_id IN (7200, 7201)
      AND user_id IS NOT NULL AND workstation_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT opened.transaction_id AS login_id, opened.user_id, opened.workstation_id,
       opened.transaction_date AS login_time, closed.transaction_id AS logoff_id,
       closed.transaction_date AS logoff_time,
       (epoch_us(closed.transaction_date) - epoch_us(opened.transaction_date)) // 1000000 AS session_seconds
FROM followed opened
LEFT JOIN transaction_headers closed ON closed.transaction_id = opened.next_id AND closed.transaction_type_id = 7201
WHERE opened.transaction_type_id = 7200
