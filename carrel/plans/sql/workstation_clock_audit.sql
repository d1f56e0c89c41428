WITH delays AS (
    SELECT workstation_id, trunc((epoch_us(transaction_date) - epoch_us(tran_client_date)) / 1000000) AS seconds
    FROM transaction_headers
)
SELECT workstation_id, description AS workstation, count(*) AS events, count(*) - count(seconds) AS untimed,
       count(*) FILTER (seconds < -60) AS ahead,
       count(*) FILTER (seconds > 86400 AND seconds <= 365 * 86400) AS late,
       count(*) FILTER (seconds > 365 * 86400) AS reset
FROM delays LEFT JOIN code_tables ON code_table = 'workstation' AND scope_id IS NULL AND code_id = workstation_id
GROUP BY ALL
