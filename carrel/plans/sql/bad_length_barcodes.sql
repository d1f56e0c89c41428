SELECT item_id, assigned_branch_id AS branch_id, length(rtrim(barcode, ' '))::INT AS barcode_length
FROM item_records
WHERE record_status_id = 1 AND barcode_length <> 14
