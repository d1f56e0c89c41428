WITH lent AS (
    SELECT h.transaction_id, h.organization_id AS branch_id,
           named.num_value AS item,
           min(d.num_value) FILTER (d.transaction_subtype_id = 60) AS code,
           min(d.num_value) FILTER (d.transaction_subtype_id = 125) AS lender,
           min(d.num_value) FILTER (d.transaction_subtype_id = 296) AS shelf
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    JOIN transaction_details named ON named.transaction_id = h.transaction_id AND named.transaction_subtype_id = 38
    WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024
    GROUP BY ALL
)
SELECT branch_id, count(*) AS checkouts, count(*) - count(item_id) AS deleted,
       count(lender) FILTER (item_id IS NOT NULL AND lender IS DISTINCT FROM assigned_branch_id) AS moved,
       count(shelf) FILTER (item_id IS NOT NULL AND shelf IS DISTINCT FROM shelf_location_id) AS reshelved,
       count(code) FILTER (item_id IS NOT NULL AND code IS DISTINCT FROM statistical_code_id) AS recoded
FROM lent LEFT JOIN item_records ON item_id = item
WHERE item IS NOT NULL
GROUP BY ALL
