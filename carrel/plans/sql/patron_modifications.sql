WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT h.transaction_id, h.tran_client_date AS event_time, o.name AS branch_name, staff.description AS user_name,
       desk.description AS workstation, p.patron_id, p.patron_full_name AS patron_name,
       a315.num_value AS via_web_client
FROM transaction_headers h
JOIN transaction_details a6 ON a6.transaction_id = h.transaction_id AND a6.transaction_subtype_id = 6
LEFT JOIN transaction_details a315 ON a315.transaction_id = h.transaction_id AND a315.transaction_subtype_id = 315
JOIN patrons p ON p.patron_id = a6.num_value
JOIN organizations o ON o.organization_id = h.organization_id
JOIN codes staff ON staff.code_table = 'staff_user' AND staff.code_id = h.user_id
JOIN codes desk ON desk.code_table = 'workstation' AND desk.code_id = h.workstation_id
WHERE h.transaction_type_id = 2003 AND year(h.tran_client_date) = 2024
