SELECT CASE WHEN h.transaction_id IS NULL THEN 'no_header'
            WHEN h.tran_client_date IS NULL THEN 'no_time'
            WHEN h.transaction_type_id IS NULL THEN 'no_type'
            ELSE 'loaded' END AS outcome,
       strftime(h.tran_client_date, '%Y%m') AS event_month,
       count(DISTINCT coalesce(h.transaction_id, d.transaction_id)) AS transactions,
       count(d.present) AS detail_rows
FROM transaction_headers h
FULL JOIN (SELECT transaction_id, true AS present FROM transaction_details) d ON d.transaction_id = h.transaction_id
GROUP BY ALL
