SELECT 'outside_codes' AS selection, item_id
FROM item_records
WHERE assigned_branch_id = 15 AND collection_id <> 6 AND shelf_location_id <> 122 AND loan_period_code_id <> 2
  AND material_type_id <> 11
UNION ALL
SELECT 'still_circulating', item_id
FROM item_records
WHERE assigned_branch_id = 23 AND loan_period_code_id <> 1 AND material_type_id <> 11
UNION ALL
SELECT 'period_by_collection', item_id
FROM item_records
WHERE assigned_branch_id = 8 AND loan_period_code_id = 3 AND collection_id NOT IN (6, 8, 11, 15, 17)
UNION ALL
SELECT 'fine_equals', item_id FROM item_records WHERE assigned_branch_id = 8 AND fine_code_id = 5
UNION ALL
SELECT 'fine_differs', item_id FROM item_records WHERE assigned_branch_id = 20 AND fine_code_id <> 1
UNION ALL
SELECT 'period_differs', item_id FROM item_records WHERE assigned_branch_id = 5 AND loan_period_code_id <> 7
UNION ALL
SELECT 'stat_differs', item_id
FROM item_records
WHERE record_status_id = 1 AND collection_id = 17 AND statistical_code_id <> 11
UNION ALL
SELECT 'holdable_type', item_id FROM item_records WHERE material_type_id = 5 AND holdable
