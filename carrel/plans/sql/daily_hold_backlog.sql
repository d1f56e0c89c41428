WITH history AS (
    SELECT DISTINCT h.transaction_id, h.transaction_type_id AS kind, h.tran_client_date AS moment, d.num_value AS hold_id,
           (SELECT min(num_value) FROM transaction_details
            WHERE transaction_id = h.transaction_id AND transaction_subtype_id = 130) AS pickup_branch_id
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    WHERE (h.transaction_type_id BETWEEN 6005 AND 6013 OR h.transaction_type_id BETWEEN 6051 AND 6054
           OR h.transaction_type_id IN (6039, 6058))
      AND d.transaction_subtype_id = 233 AND d.num_value IS NOT NULL
), days AS (
    SELECT DATE '2024-01-01' + range::INT AS backlog_day FROM range(366)
), deciding AS (
    SELECT * FROM days JOIN history ON moment < backlog_day + 1
    QUALIFY row_number() OVER (PARTITION BY backlog_day, hold_id ORDER BY moment DESC, transaction_id DESC) = 1
)
SELECT backlog_day, pickup_branch_id, count(*) FILTER (kind IN (6005, 6010, 6058)) AS waiting,
       count(*) FILTER (kind = 6012) AS in_transit, count(*) FILTER (kind = 6006) AS on_shelf,
       (backlog_day - min(moment)::DATE)::INT AS oldest_days
FROM deciding
WHERE kind IN (6005, 6010, 6058, 6012, 6006)
GROUP BY backlog_day, pickup_branch_id
