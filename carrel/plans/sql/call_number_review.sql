SELECT item_id, assigned_branch_id AS branch_id, collection_id, material_type_id, shelf_location_id, barcode,
       item_status_id, record_status_id, call_number, call_number_prefix, classification_number, cutter_number,
       call_number_suffix
FROM item_records
WHERE record_status_id = 1 AND replace(cutter_number, ' ', '') <> ''
