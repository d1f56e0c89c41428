WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT h.transaction_type_id, h.tran_client_date AS event_time, h.workstation_id, desk.short_name AS computer_name,
       a7.num_value AS patron_code_id, code.description AS patron_code,
       a13.num_value AS patron_branch_id, home.name AS patron_branch, here.name AS branch_name,
       a149.num_value AS pickup_branch_id, pickup.name AS pickup_branch
FROM transaction_headers h
JOIN transaction_details a7 ON a7.transaction_id = h.transaction_id AND a7.transaction_subtype_id = 7
JOIN transaction_details a13 ON a13.transaction_id = h.transaction_id AND a13.transaction_subtype_id = 13
JOIN transaction_details a149 ON a149.transaction_id = h.transaction_id AND a149.transaction_subtype_id = 149
JOIN codes desk ON desk.code_table = 'workstation' AND desk.code_id = h.workstation_id
JOIN codes code ON code.code_table = 'patron_code' AND code.code_id = a7.num_value
JOIN organizations here ON here.organization_id = h.organization_id
JOIN organizations home ON home.organization_id = a13.num_value
JOIN organizations pickup ON pickup.organization_id = a149.num_value
WHERE h.transaction_type_id = 6033 AND h.tran_client_date >= '2024-07-01' AND h.tran_client_date < '2025-01-01'
