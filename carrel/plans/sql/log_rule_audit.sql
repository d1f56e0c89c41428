WITH logged AS (
    SELECT transaction_type_id, transaction_subtype_id, count(*) AS entries, count(DISTINCT num_value) AS variants
    FROM transaction_headers JOIN transaction_details USING (transaction_id)
    WHERE transaction_subtype_id IS NOT NULL
    GROUP BY transaction_id, transaction_type_id, transaction_subtype_id
), candidates AS (
    SELECT transaction_type_id, transaction_subtype_id, false AS by_rule FROM logged
    UNION
    SELECT scope_id, code_id, true FROM code_tables WHERE code_table = 'transaction_rule'
), pairs AS (
    SELECT transaction_type_id, transaction_subtype_id, bool_or(by_rule) AS defined FROM candidates GROUP BY ALL
)
SELECT transaction_type_id, transaction_subtype_id, defined, events, events - count(entries) AS missing,
       count(*) FILTER (entries > 1) AS repeated, count(*) FILTER (variants > 1) AS conflicting,
       coalesce(sum(entries), 0)::BIGINT AS detail_rows
FROM pairs
JOIN (SELECT transaction_type_id, count(*) AS events FROM transaction_headers GROUP BY ALL) USING (transaction_type_id)
LEFT JOIN logged USING (transaction_type_id, transaction_subtype_id)
GROUP BY transaction_type_id, transaction_subtype_id, defined, events
