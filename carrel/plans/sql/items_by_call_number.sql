WITH copies AS (
    SELECT *, assigned_branch_id AS branch_id, lower(call_number) AS lowered
    FROM item_records
    WHERE record_status_id = 1
)
SELECT 'prefix' AS selection, item_id, branch_id, call_number FROM copies WHERE lowered GLOB 'jnf*' AND NOT ill_flag
UNION ALL
SELECT 'ranged', item_id, branch_id, call_number FROM copies WHERE lowered GLOB 'e [0-9][3-6]*'
UNION ALL
SELECT 'either', item_id, branch_id, call_number
FROM copies
WHERE (lowered GLOB 'j [0-9][3-9]*' OR lowered GLOB 'j b *') AND collection_id = 3 AND material_type_id <> 9
