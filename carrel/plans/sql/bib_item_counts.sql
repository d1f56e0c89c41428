SELECT bib_id, count(item_id) AS item_count
FROM bibs LEFT JOIN item_records USING (bib_id)
GROUP BY ALL
