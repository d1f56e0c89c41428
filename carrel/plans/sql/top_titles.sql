SELECT b.bib_id, b.browse_title AS title, b.browse_author AS author,
       a4.num_value AS material_type_id, m.description AS material_type,
       a296.num_value AS shelf_location_id, shelf.description AS shelf_location, count(*) AS checkouts
FROM transaction_headers h
JOIN transaction_details a4 ON a4.transaction_id = h.transaction_id AND a4.transaction_subtype_id = 4
JOIN transaction_details a38 ON a38.transaction_id = h.transaction_id AND a38.transaction_subtype_id = 38
JOIN transaction_details a296 ON a296.transaction_id = h.transaction_id AND a296.transaction_subtype_id = 296
JOIN item_records i ON i.item_id = a38.num_value
JOIN bibs b ON b.bib_id = i.bib_id
JOIN code_tables m ON m.code_table = 'material_type' AND m.scope_id IS NULL AND m.code_id = a4.num_value
LEFT JOIN code_tables shelf
  ON shelf.code_table = 'shelf_location' AND shelf.scope_id = i.assigned_branch_id AND shelf.code_id = a296.num_value
WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024 AND a296.num_value <> 151
GROUP BY ALL
ORDER BY checkouts DESC, b.bib_id, a4.num_value, a296.num_value, shelf_location NULLS FIRST
LIMIT 40
