WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT h.tran_client_date AS event_time, r.request_id, kind.description AS ill_action, s.transaction_string AS title,
       f.description AS format_name, r.staff_notes, p.organization_id AS patron_branch_id,
       p.patron_full_name AS patron_name
FROM transaction_headers h
JOIN transaction_details a6 ON a6.transaction_id = h.transaction_id AND a6.transaction_subtype_id = 6
JOIN transaction_details a13 ON a13.transaction_id = h.transaction_id AND a13.transaction_subtype_id = 13
JOIN transaction_details a49 ON a49.transaction_id = h.transaction_id AND a49.transaction_subtype_id = 49
JOIN transaction_details a149 ON a149.transaction_id = h.transaction_id AND a149.transaction_subtype_id = 149
JOIN transaction_details a177 ON a177.transaction_id = h.transaction_id AND a177.transaction_subtype_id = 177
JOIN codes kind ON kind.code_table = 'transaction_type' AND kind.code_id = h.transaction_type_id
JOIN patrons p ON p.patron_id = a6.num_value
JOIN transaction_strings s ON s.transaction_string_id = a49.num_value
JOIN organizations home ON home.organization_id = a13.num_value
JOIN organizations pickup ON pickup.organization_id = a149.num_value
JOIN requests r ON r.request_id = a177.num_value AND r.request_kind = 'ill'
JOIN codes f ON f.code_table = 'format' AND f.code_id = r.format_id
WHERE h.transaction_type_id IN (6033, 6035, 6036) AND strftime(h.tran_client_date, '%Y%m') = '202412'
