WITH lent AS (
    SELECT h.transaction_id, h.organization_id AS branch_id, strftime(h.tran_client_date, '%Y%m') AS event_month,
           min(d.num_value) FILTER (d.transaction_subtype_id = 6) AS patron_id,
           min(d.num_value) FILTER (d.transaction_subtype_id = 123) AS home,
           min(d.num_value) FILTER (d.transaction_subtype_id = 125) AS lender,
           count(*) FILTER (d.transaction_subtype_id = 145 AND d.num_value IN (53, 55)) > 0 AS for_network
    FROM transaction_headers h LEFT JOIN transaction_details d USING (transaction_id)
    WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024
    GROUP BY ALL
)
SELECT CASE grouping(branch_id, event_month) WHEN 0 THEN 'month' WHEN 1 THEN 'branch' ELSE 'all' END AS grouped_by,
       branch_id, event_month, count(*) AS checkouts,
       count(*) FILTER (for_network) AS network,
       count(*) FILTER (NOT for_network AND home = lender) AS own_stock,
       count(*) FILTER (NOT for_network AND home <> lender) AS shared_stock,
       count(*) FILTER (NOT for_network AND (home IS NULL OR lender IS NULL)) AS unclassified,
       count(DISTINCT patron_id) AS patrons
FROM lent
GROUP BY ROLLUP (branch_id, event_month)
HAVING count(*) > 0
