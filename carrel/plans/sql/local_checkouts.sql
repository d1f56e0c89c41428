WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT DISTINCT h.tran_client_date AS event_time, h.organization_id AS branch_id, here.name AS branch_name,
       h.transaction_id, a145.num_value AS checkout_type,
       a123.num_value AS patron_branch_id, home.name AS patron_branch, a6.num_value AS patron_id,
       a7.num_value AS patron_code_id, code.description AS patron_code,
       a125.num_value AS item_branch_id, lender.name AS item_branch, a38.num_value AS item_id,
       h.user_id, staff.description AS user_name, h.workstation_id, desk.description AS workstation
FROM transaction_headers h
JOIN transaction_details a6 ON a6.transaction_id = h.transaction_id AND a6.transaction_subtype_id = 6
JOIN transaction_details a7 ON a7.transaction_id = h.transaction_id AND a7.transaction_subtype_id = 7
JOIN transaction_details a38 ON a38.transaction_id = h.transaction_id AND a38.transaction_subtype_id = 38
JOIN transaction_details a123 ON a123.transaction_id = h.transaction_id AND a123.transaction_subtype_id = 123
JOIN transaction_details a125 ON a125.transaction_id = h.transaction_id AND a125.transaction_subtype_id = 125
LEFT JOIN transaction_details a145 ON a145.transaction_id = h.transaction_id AND a145.transaction_subtype_id = 145
JOIN organizations here ON here.organization_id = h.organization_id
JOIN organizations home ON home.organization_id = a123.num_value
JOIN organizations lender ON lender.organization_id = a125.num_value
JOIN codes code ON code.code_table = 'patron_code' AND code.code_id = a7.num_value
JOIN codes staff ON staff.code_table = 'staff_user' AND staff.code_id = h.user_id
JOIN codes desk ON desk.code_table = 'workstation' AND desk.code_id = h.workstation_id
WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024
  AND (a145.num_value IS NULL OR a145.num_value NOT IN (53, 55))
