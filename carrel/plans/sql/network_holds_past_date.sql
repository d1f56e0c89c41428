SELECT request_id
FROM requests
WHERE request_kind = 'ill' AND is_network AND status_id = 10 AND hold_till_date < '2025-01-15 12:00:00'
