SELECT h.organization_id AS branch_id, here.name AS branch_name, count(DISTINCT h.transaction_id) AS total
FROM transaction_headers h
JOIN transaction_details a13 ON a13.transaction_id = h.transaction_id AND a13.transaction_subtype_id = 13
JOIN organizations here ON here.organization_id = h.organization_id
JOIN organizations home ON home.organization_id = a13.num_value
WHERE h.transaction_type_id = 6035 AND year(h.tran_client_date) = 2024
GROUP BY ALL
