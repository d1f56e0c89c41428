SELECT code_table, NULL::BIGINT AS branch_id, NULL::VARCHAR AS branch_name, NULL::VARCHAR AS branch_display_name,
       code_id, description, short_name, note
FROM code_tables
WHERE code_table IN ('item_status', 'loan_period_code', 'patron_code', 'format') AND scope_id IS NULL
UNION ALL
SELECT code_table, organization_id, name, display_name, code_id, description, short_name, note
FROM code_tables JOIN organizations ON organization_id = scope_id
WHERE code_table IN ('shelf_location', 'statistical_code', 'patron_stat_class', 'item_block')
UNION ALL
SELECT used.code_table, o.organization_id, o.name, o.display_name, c.code_id, c.description, c.short_name, c.note
FROM code_tables used
JOIN organizations o ON o.organization_id = used.scope_id
JOIN code_tables c ON c.code_table = 'collection' AND c.scope_id IS NULL AND c.code_id = used.code_id
WHERE used.code_table = 'branch_collection'
