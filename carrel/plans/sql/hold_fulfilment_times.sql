WITH history AS (
    SELECT a233.num_value AS hold_id, h.transaction_id, h.transaction_type_id AS kind, h.tran_client_date AS moment
    FROM transaction_headers h
    JOIN transaction_details a233 ON a233.transaction_id = h.transaction_id AND a233.transaction_subtype_id = 233
    WHERE a233.num_value IS NOT NULL AND h.tran_client_date IS NOT NULL
), placings AS (
    SELECT e.hold_id, min(e.moment) AS placed_at, min(a130.num_value) AS pickup_branch_id
    FROM history e
    LEFT JOIN transaction_details a130 ON a130.transaction_id = e.transaction_id AND a130.transaction_subtype_id = 130
    WHERE e.kind = 6005
    GROUP BY ALL
), holds AS (
    SELECT p.pickup_branch_id, bool_or(e.kind = 6008) AS left_unclaimed,
           (epoch_us(min(e.moment) FILTER (e.kind = 6006 AND e.moment >= p.placed_at)) - epoch_us(p.placed_at))
               // 1000000 AS wait
    FROM placings p JOIN history e USING (hold_id)
    GROUP BY p.hold_id, p.pickup_branch_id, p.placed_at
), branches AS (
    SELECT pickup_branch_id, count(*) AS placed, count(wait) AS filled, count(*) FILTER (left_unclaimed) AS unclaimed,
           list(wait ORDER BY wait) FILTER (wait IS NOT NULL) AS waits
    FROM holds
    GROUP BY ALL
)
SELECT pickup_branch_id, placed, filled, unclaimed,
       waits[(filled + 1) // 2] AS median_wait_seconds, waits[(9 * filled + 9) // 10] AS p90_wait_seconds
FROM branches
