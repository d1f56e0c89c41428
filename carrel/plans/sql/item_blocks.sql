SELECT 'system' AS selection, item_id, assigned_branch_id AS branch_id, barcode, block_id, description AS block_text
FROM (SELECT *, unnest(system_block_ids) AS block_id FROM item_records)
JOIN code_tables ON code_table = 'system_block' AND scope_id IS NULL AND code_id = block_id
UNION ALL
SELECT 'text_equals', item_id, assigned_branch_id, barcode, NULL, free_text_block
FROM item_records
WHERE lower(rtrim(free_text_block, ' ')) = 'network copy: kept off site'
UNION ALL
SELECT 'text_contains', item_id, assigned_branch_id, barcode, NULL, free_text_block
FROM item_records
WHERE item_status_id = 16 AND contains(lower(free_text_block), 'disc')
