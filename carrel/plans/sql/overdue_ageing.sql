WITH overdue AS (
    SELECT *, DATE '2025-01-15' - loan_due_date::DATE AS late FROM item_records WHERE loan_patron_id IS NOT NULL
)
SELECT assigned_branch_id AS branch_id,
       CASE WHEN late < 8 THEN 1 WHEN late < 31 THEN 8 WHEN late < 91 THEN 31 WHEN late < 366 THEN 91 ELSE 366 END
           AS days_overdue,
       count(*) AS loans, count(DISTINCT loan_patron_id) AS patrons,
       coalesce(sum(price), 0)::DECIMAL(29, 4) AS total_price
FROM overdue
WHERE late > 0
GROUP BY ALL
