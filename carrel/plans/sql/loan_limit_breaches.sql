WITH limits AS (
    SELECT organization_id AS branch_id, patron_code_id, material_type_id, min(max_items) AS max_items
    FROM (SELECT organization_id, unnest(loan_limits, recursive := true) FROM organizations)
    GROUP BY ALL
), borrowed AS (
    SELECT p.patron_id, i.loaning_org_id AS branch_id, i.material_type_id, p.patron_code_id, count(*) AS open_loans
    FROM item_records i JOIN patrons p ON p.patron_id = i.loan_patron_id
    GROUP BY ALL
)
SELECT borrowed.*, max_items
FROM borrowed JOIN limits USING (branch_id, patron_code_id, material_type_id)
WHERE open_loans > max_items
