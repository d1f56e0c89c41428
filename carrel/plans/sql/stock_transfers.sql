WITH uses AS (
    SELECT DISTINCT transaction_id, h.organization_id, d.num_value AS item_id
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024 AND d.transaction_subtype_id = 38
), stock AS (
    SELECT * FROM item_records
    WHERE record_status_id = 1 AND NOT ill_flag AND item_status_id NOT IN (7, 10, 11)
      AND assigned_branch_id IS NOT NULL
), receivers AS (
    SELECT i.bib_id, u.organization_id AS to_branch_id, count(*) AS checkouts
    FROM uses u JOIN item_records i USING (item_id)
    WHERE u.organization_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM stock s WHERE s.bib_id = i.bib_id AND s.assigned_branch_id = u.organization_id)
    GROUP BY i.bib_id, u.organization_id
    QUALIFY row_number() OVER (PARTITION BY i.bib_id ORDER BY count(*) DESC, u.organization_id) = 1
), spares AS (
    SELECT * FROM stock s
    WHERE item_status_id = 1 AND creation_date < '2024-01-01'
      AND NOT EXISTS (SELECT 1 FROM uses u WHERE u.item_id = s.item_id)
    QUALIFY row_number() OVER (PARTITION BY bib_id ORDER BY item_id) = 1
)
SELECT s.assigned_branch_id AS from_branch_id, r.to_branch_id, s.item_id, bib_id, b.browse_title AS title, r.checkouts
FROM spares s JOIN receivers r USING (bib_id) JOIN bibs b USING (bib_id)
WHERE r.checkouts >= 2
