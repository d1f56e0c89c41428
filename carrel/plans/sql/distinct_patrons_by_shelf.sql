SELECT o.name AS branch_name, count(DISTINCT a6.num_value) AS patrons
FROM transaction_headers h
JOIN transaction_details a6 ON a6.transaction_id = h.transaction_id AND a6.transaction_subtype_id = 6
JOIN transaction_details a296 ON a296.transaction_id = h.transaction_id AND a296.transaction_subtype_id = 296
JOIN organizations o ON o.organization_id = h.organization_id
WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024 AND a296.num_value BETWEEN 1 AND 10
GROUP BY ALL
