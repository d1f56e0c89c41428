SELECT 'candidate' AS selection, item_id, material_type_id, creation_date
FROM item_records
WHERE NOT loanable_outside_system AND material_type_id NOT IN (5, 6, 17, 21, 22)
  AND creation_date <= '2024-10-17 12:00:00'
UNION ALL
SELECT 'not_contributed', item_id, material_type_id, creation_date
FROM item_records
WHERE NOT loanable_outside_system AND material_type_id IN (1, 2, 3, 4, 8, 14, 18, 31)
  AND item_status_id IN (1, 2, 3, 4, 6) AND creation_date >= '2023-01-01' AND creation_date < '2023-08-01'
UNION ALL
SELECT 'embargoed', item_id, material_type_id, creation_date
FROM item_records
WHERE lower(name_of_piece) = 'embargo' AND item_status_id IN (1, 2, 3, 4, 6) AND creation_date <= '2024-01-01'
