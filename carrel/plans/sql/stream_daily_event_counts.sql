SELECT tran_client_date::DATE AS event_day, organization_id AS branch_id, transaction_type_id, count(*) AS events,
       count(*) FILTER (transaction_date > tran_client_date + INTERVAL 24 HOUR) AS late_events
FROM transaction_headers
GROUP BY ALL
