WITH history AS (
    SELECT h.transaction_id, h.transaction_type_id AS kind, h.tran_client_date AS moment, h.organization_id,
           named.num_value AS hold_id,
           min(d.num_value) FILTER (d.transaction_subtype_id = 6) AS patron_id,
           min(d.num_value) FILTER (d.transaction_subtype_id = 38) AS item_id
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    JOIN transaction_details named ON named.transaction_id = h.transaction_id AND named.transaction_subtype_id = 233
    WHERE (h.transaction_type_id BETWEEN 6005 AND 6013 OR h.transaction_type_id BETWEEN 6051 AND 6054
           OR h.transaction_type_id IN (6039, 6058))
      AND h.tran_client_date IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT * FROM history
    WHERE hold_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hold_id ORDER BY moment DESC, transaction_id DESC) = 1
)
SELECT l.organization_id AS branch_id, l.hold_id, l.moment AS ready_at, l.patron_id, p.patron_full_name AS patron_name,
       l.item_id, i.barcode AS item_barcode, b.browse_title AS title
FROM latest l
LEFT JOIN patrons p ON p.patron_id = l.patron_id
LEFT JOIN item_records i ON i.item_id = l.item_id
LEFT JOIN bibs b ON b.bib_id = i.bib_id
WHERE l.kind = 6006 AND l.moment < '2025-01-08 12:00'
