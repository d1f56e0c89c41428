SELECT bib_id, coalesce(record_status_id = 2, false) AS provisional
FROM bibs b
WHERE NOT ill_flag AND NOT EXISTS (SELECT 1 FROM item_records i WHERE i.bib_id = b.bib_id)
