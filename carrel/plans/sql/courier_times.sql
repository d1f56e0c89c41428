WITH history AS (
    SELECT h.transaction_id, h.transaction_type_id AS kind, h.tran_client_date AS moment, h.organization_id,
           named.num_value AS hold_id,
           min(d.num_value) FILTER (d.transaction_subtype_id = 130) AS pickup
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    JOIN transaction_details named ON named.transaction_id = h.transaction_id AND named.transaction_subtype_id = 233
    WHERE h.transaction_type_id IN (6006, 6012) AND h.tran_client_date IS NOT NULL
    GROUP BY ALL
), shipments AS (
    SELECT * FROM history
    WHERE kind = 6012 AND hold_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hold_id ORDER BY moment, transaction_id) = 1
), trips AS (
    SELECT s.organization_id AS from_branch_id, s.pickup AS to_branch_id,
           (epoch_us(min(r.moment)) - epoch_us(s.moment)) // 3600000000 AS taken
    FROM shipments s LEFT JOIN history r ON r.hold_id = s.hold_id AND r.kind = 6006 AND r.moment >= s.moment
    WHERE year(s.moment) = 2024
    GROUP BY s.hold_id, s.organization_id, s.pickup, s.moment
), routes AS (
    SELECT from_branch_id, to_branch_id, count(*) AS shipped, count(taken) AS arrived,
           list(taken ORDER BY taken) FILTER (taken IS NOT NULL) AS times
    FROM trips
    GROUP BY ALL
)
SELECT from_branch_id, to_branch_id, shipped, arrived,
       times[(arrived + 1) // 2] AS median_hours, times[(9 * arrived + 9) // 10] AS p90_hours
FROM routes
