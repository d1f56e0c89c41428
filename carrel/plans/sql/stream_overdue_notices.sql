SELECT DISTINCT n.patron_id, n.item_id, n.notification_type_id, n.creation_date::DATE AS notice_day,
       i.loan_due_date::DATE AS due_day, (n.creation_date::DATE - i.loan_due_date::DATE)::INT AS days_overdue
FROM notices n JOIN item_records i ON i.item_id = n.item_id AND i.loan_patron_id = n.patron_id
WHERE n.notification_type_id IN (1, 12, 13) AND n.creation_date IS NOT NULL
