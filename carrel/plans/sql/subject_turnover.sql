WITH subjects AS (
    SELECT DISTINCT bib_id, lower(rtrim(entry.data, ' ')) AS subject
    FROM (SELECT bib_id, unnest(subfields) AS entry FROM bib_tags WHERE tag_number = 650)
    WHERE lower(rtrim(entry.subfield, ' ')) = 'a' AND rtrim(entry.data, ' ') <> ''
), uses AS (
    SELECT DISTINCT transaction_id, d.num_value AS item_id
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024 AND d.transaction_subtype_id = 38
)
SELECT s.subject, count(DISTINCT s.bib_id) AS titles, count(DISTINCT i.item_id) AS item_count,
       count(u.transaction_id) AS checkouts, count(u.transaction_id) / count(DISTINCT i.item_id) AS turnover
FROM subjects s
JOIN item_records i ON i.bib_id = s.bib_id
LEFT JOIN uses u ON u.item_id = i.item_id
WHERE i.record_status_id = 1 AND NOT i.ill_flag AND i.item_status_id NOT IN (7, 10, 11)
GROUP BY ALL
