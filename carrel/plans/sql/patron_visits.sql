WITH lent AS (
    SELECT h.transaction_id, h.organization_id AS branch_id, h.tran_client_date AS moment, min(d.num_value) AS patron_id
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024
      AND d.transaction_subtype_id = 6 AND d.num_value IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT *, lead(moment) OVER (PARTITION BY patron_id, branch_id ORDER BY moment, transaction_id) AS next_moment
    FROM lent
)
SELECT branch_id, strftime(moment, '%Y%m') AS event_month,
       count(*) FILTER (next_moment IS NULL OR next_moment >= moment + INTERVAL 30 MINUTE) AS visits,
       count(DISTINCT patron_id) AS visitors, count(*) AS checkouts
FROM followed
GROUP BY ALL
