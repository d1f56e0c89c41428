WITH borrowers AS (
    SELECT transaction_id, min(num_value) AS patron_id
    FROM transaction_headers JOIN transaction_details USING (transaction_id)
    WHERE transaction_type_id = 6001 AND transaction_subtype_id = 6
    GROUP BY ALL
), reads AS (
    SELECT DISTINCT patron_id, i.bib_id
    FROM borrowers
    JOIN patrons USING (patron_id)
    JOIN transaction_details d USING (transaction_id)
    JOIN item_records i ON i.item_id = d.num_value AND d.transaction_subtype_id = 38
    JOIN bibs b ON b.bib_id = i.bib_id
    WHERE patron_code_id NOT BETWEEN 8 AND 12
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY bib_id) AS readers FROM reads
), pairs AS (
    SELECT a.bib_id, b.bib_id AS other_bib_id, count(*) AS shared_readers,
           count(*) / (a.readers + b.readers - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.patron_id = b.patron_id AND a.bib_id <> b.bib_id
    GROUP BY a.bib_id, b.bib_id, a.readers, b.readers
    HAVING count(*) >= 3
)
SELECT bib_id, other_bib_id,
       (row_number() OVER (PARTITION BY bib_id ORDER BY similarity DESC, other_bib_id))::INT AS rank,
       shared_readers, similarity
FROM pairs
QUALIFY rank <= 10
