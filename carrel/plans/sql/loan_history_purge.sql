WITH open_checkouts AS (
    SELECT DISTINCT transaction_id, loan_patron_id
    FROM transaction_headers JOIN transaction_details USING (transaction_id) JOIN item_records ON item_id = num_value
    WHERE transaction_type_id = 6001 AND transaction_subtype_id = 38
), purged AS (
    SELECT h.transaction_type_id, d.transaction_subtype_id, d.num_value,
           CASE WHEN d.transaction_subtype_id IS DISTINCT FROM 6 OR h.transaction_date >= '2024-10-17 12:00'
                  OR o.transaction_id IS NOT NULL THEN d.num_value END AS kept
    FROM transaction_details d
    LEFT JOIN transaction_headers h ON h.transaction_id = d.transaction_id
    LEFT JOIN open_checkouts o ON o.transaction_id = d.transaction_id AND o.loan_patron_id = d.num_value
)
SELECT transaction_type_id, transaction_subtype_id, count(*) AS detail_rows, count(kept) AS kept_values,
       count(DISTINCT kept) AS distinct_values, count(num_value) - count(kept) AS erased
FROM purged
GROUP BY ALL
