WITH lent AS (
    SELECT a38.num_value AS item_id, count(DISTINCT h.transaction_id) AS uses
    FROM transaction_headers h
    JOIN transaction_details a38 ON a38.transaction_id = h.transaction_id AND a38.transaction_subtype_id = 38
    WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024
    GROUP BY ALL
), stock AS (
    SELECT assigned_branch_id AS branch_id, collection_id, price, coalesce(lent.uses, 0) AS times_lent,
           lent.uses IS NULL AND creation_date < '2024-01-01' AS idle
    FROM item_records LEFT JOIN lent USING (item_id)
    WHERE record_status_id = 1 AND NOT ill_flag AND item_status_id NOT IN (7, 10, 11)
)
SELECT branch_id, collection_id, count(*) AS item_count, sum(times_lent)::BIGINT AS checkouts,
       sum(times_lent)::DOUBLE / count(*) AS turnover, count(*) FILTER (idle) AS idle_items,
       coalesce(sum(price) FILTER (idle), 0)::DECIMAL(29, 4) AS idle_value
FROM stock
GROUP BY ALL
