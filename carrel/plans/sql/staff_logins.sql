WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT h.transaction_id, h.user_id, staff.description AS user_name, h.transaction_date, h.transaction_type_id,
       kind.description AS event_type
FROM transaction_headers h
JOIN codes staff ON staff.code_table = 'staff_user' AND staff.code_id = h.user_id
JOIN codes kind ON kind.code_table = 'transaction_type' AND kind.code_id = h.transaction_type_id
WHERE h.transaction_type_id IN (7200, 7201) AND year(h.transaction_date) = 2024
