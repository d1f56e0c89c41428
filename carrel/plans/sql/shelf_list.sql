SELECT item_id, assigned_branch_id AS branch_id, collection_id, material_type_id, shelf_location_id, barcode,
       item_status_id, record_status_id, call_number
FROM item_records
WHERE record_status_id = 1 AND shelf_location_id IN (2, 13, 52)
