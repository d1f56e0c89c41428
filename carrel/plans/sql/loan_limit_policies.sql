WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT l.organization_id AS branch_id, l.name AS branch_name, l.patron_code_id, p.description AS patron_code,
       l.material_type_id, m.description AS material_type, l.max_items, l.max_request_items
FROM (SELECT organization_id, name, unnest(loan_limits, recursive := true) FROM organizations) l
JOIN codes p ON p.code_table = 'patron_code' AND p.code_id = l.patron_code_id
JOIN codes m ON m.code_table = 'material_type' AND m.code_id = l.material_type_id
