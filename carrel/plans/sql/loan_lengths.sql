WITH movements AS (
    SELECT h.transaction_id, h.transaction_type_id AS kind, h.tran_client_date AS moment,
           named.num_value AS item_id,
           min(d.num_value) FILTER (d.transaction_subtype_id = 4) AS material_type_id
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    JOIN transaction_details named ON named.transaction_id = h.transaction_id AND named.transaction_subtype_id = 38
    WHERE h.transaction_type_id IN (6001, 6002) AND h.tran_client_date IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT *, if(lead(kind) OVER copy = 6002, (lead(moment) OVER copy)::DATE - moment::DATE, NULL)::INT AS kept
    FROM movements
    WHERE item_id IS NOT NULL
    WINDOW copy AS (PARTITION BY item_id ORDER BY moment, transaction_id)
), materials AS (
    SELECT material_type_id, count(*) AS checkouts, count(kept) AS returned,
           list(kept ORDER BY kept) FILTER (kept IS NOT NULL) AS lengths
    FROM followed
    WHERE kind = 6001 AND year(moment) = 2024
    GROUP BY ALL
)
SELECT material_type_id, checkouts, returned,
       lengths[(returned + 1) // 2] AS median_days, lengths[(9 * returned + 9) // 10] AS p90_days
FROM materials
