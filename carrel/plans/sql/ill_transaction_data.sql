SELECT h.*, d.transaction_subtype_id, d.num_value, d.date_value,
       o.organization_code_id, o.name, o.display_name, o.abbreviation
FROM transaction_headers h
JOIN transaction_details d ON d.transaction_id = h.transaction_id
JOIN organizations o ON o.organization_id = h.organization_id
WHERE h.transaction_type_id = 6033 AND d.transaction_subtype_id = 177 AND year(h.tran_client_date) = 2024
