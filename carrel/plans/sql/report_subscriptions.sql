SELECT u.code_id AS owner_id, u.description AS user_name, s.code_id AS subscription_id, s.description AS subscription
FROM code_tables u
LEFT JOIN code_tables s ON s.code_table = 'report_subscription' AND s.scope_id = u.code_id
WHERE u.code_table = 'report_user' AND u.scope_id IS NULL AND contains(lower(u.description), 'desk')
