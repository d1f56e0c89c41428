SELECT 'no_shelf' AS selection, item_id, assigned_branch_id AS branch_id
FROM item_records
WHERE record_status_id = 1 AND shelf_location_id IS NULL
UNION ALL
SELECT 'on_shelf', item_id, assigned_branch_id FROM item_records WHERE record_status_id = 1 AND shelf_location_id = 8
UNION ALL
SELECT 'new_stock', item_id, assigned_branch_id FROM item_records WHERE NOT ill_flag AND year(creation_date) = 2024
UNION ALL
SELECT 'hold_restricted', item_id, assigned_branch_id
FROM item_records
WHERE year(creation_date) = 2024 AND (holdable_by_pickup OR holdable_by_branch OR holdable_by_library)
UNION ALL
SELECT 'import_file', item_id, assigned_branch_id
FROM item_records JOIN bibs USING (bib_id)
WHERE lower(rtrim(imported_file_name, ' ')) = 'load_07.mrc'
