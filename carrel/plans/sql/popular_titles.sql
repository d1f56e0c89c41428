WITH lent AS (
    SELECT DISTINCT h.transaction_id, i.item_id, i.bib_id
    FROM transaction_headers h
    JOIN transaction_details a38 ON a38.transaction_id = h.transaction_id AND a38.transaction_subtype_id = 38
    JOIN item_records i ON i.item_id = a38.num_value
    WHERE h.transaction_type_id = 6001 AND i.bib_id IS NOT NULL
)
SELECT bib_id, count(*) AS uses, (SELECT count(*) FROM lent) AS total_uses
FROM lent
GROUP BY bib_id
HAVING count(*) * 1000 >= (SELECT count(*) FROM lent)
