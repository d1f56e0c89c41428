WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT o.entry.record_set_id, o.entry.name AS record_set_name, b.browse_title AS title, o.name AS owner_name,
       c.description AS collection, m.description AS material_type, b.browse_author AS author,
       b.browse_call_no AS bib_call_number, i.volume_number, s.description AS item_status, i.barcode,
       i.last_circ_transaction_date, i.item_id
FROM (SELECT name, unnest(record_sets) AS entry FROM organizations) o
JOIN (SELECT DISTINCT item_id, unnest(record_set_ids) AS record_set_id FROM item_records) member
  ON member.record_set_id = o.entry.record_set_id
JOIN item_records i ON i.item_id = member.item_id
JOIN bibs b ON b.bib_id = i.bib_id
JOIN codes c ON c.code_table = 'collection' AND c.code_id = i.collection_id
JOIN codes m ON m.code_table = 'material_type' AND m.code_id = i.material_type_id
JOIN codes s ON s.code_table = 'item_status' AND s.code_id = i.item_status_id
WHERE o.entry.object_type_id = 3
