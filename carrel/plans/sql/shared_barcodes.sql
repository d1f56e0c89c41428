SELECT item_id, assigned_branch_id AS branch_id, barcode,
       count(*) OVER (PARTITION BY lower(rtrim(barcode, ' '))) AS copies
FROM item_records
WHERE rtrim(barcode, ' ') <> ''
QUALIFY copies > 1
