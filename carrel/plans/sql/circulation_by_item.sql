WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT i.owning_branch_id, b.browse_title AS title, b.browse_author AS author, i.barcode, i.call_number,
       m.description AS material_type, i.shelf_location_id, c.description AS collection,
       count(DISTINCT h.transaction_id) AS checkouts
FROM transaction_headers h
JOIN transaction_details a38 ON a38.transaction_id = h.transaction_id AND a38.transaction_subtype_id = 38
JOIN item_records i ON i.item_id = a38.num_value
JOIN bibs b ON b.bib_id = i.bib_id
JOIN codes m ON m.code_table = 'material_type' AND m.code_id = i.material_type_id
JOIN codes c ON c.code_table = 'collection' AND c.code_id = i.collection_id
WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024
GROUP BY ALL
