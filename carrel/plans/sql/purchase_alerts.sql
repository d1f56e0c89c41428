WITH history AS (
    SELECT h.transaction_id, h.transaction_type_id, h.tran_client_date,
           named.num_value AS hold_id,
           min(d.num_value) FILTER (d.transaction_subtype_id = 36) AS logged_bib
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    JOIN transaction_details named ON named.transaction_id = h.transaction_id AND named.transaction_subtype_id = 233
    WHERE (h.transaction_type_id BETWEEN 6005 AND 6013 OR h.transaction_type_id BETWEEN 6051 AND 6054
           OR h.transaction_type_id IN (6039, 6058))
      AND h.tran_client_date IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT transaction_type_id, min(logged_bib) OVER (PARTITION BY hold_id) AS bib_id
    FROM history
    WHERE hold_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hold_id ORDER BY tran_client_date DESC, transaction_id DESC) = 1
), queues AS (
    SELECT b.bib_id, b.browse_title AS title, b.browse_author AS author,
           (SELECT count(*) FROM latest WHERE bib_id = b.bib_id AND transaction_type_id IN (6005, 6010))
               AS waiting_holds,
           (SELECT count(*) FROM item_records i
            WHERE i.bib_id = b.bib_id AND i.holdable AND i.record_status_id = 1 AND NOT i.ill_flag
              AND i.item_status_id NOT IN (7, 10, 11)) AS copies
    FROM bibs b
)
SELECT * FROM queues WHERE waiting_holds > 0 AND waiting_holds >= 2 * copies
