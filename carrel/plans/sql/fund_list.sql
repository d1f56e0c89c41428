WITH entries AS (SELECT organization_id, unnest(funds, recursive := true) FROM organizations)
SELECT f.fund_id, f.name AS fund_name, f.alternative_name, concat(f.parent_fund_id, ' - ', p.name) AS parent_label,
       f.organization_id, concat(t.code_id, '-', t.description) AS type_label
FROM entries f
LEFT JOIN entries p ON p.fund_id = f.parent_fund_id
LEFT JOIN code_tables t ON t.code_table = 'fund_type' AND t.scope_id IS NULL AND t.code_id = f.fund_type_id
