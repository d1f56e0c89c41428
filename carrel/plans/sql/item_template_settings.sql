WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL),
templates AS (
    SELECT organization_id AS owner_id, name AS owner_name, unnest(item_templates, recursive := true)
    FROM organizations
)
SELECT t.item_template_id, t.name AS template_name,
       concat(t.owner_id, '--', t.owner_name) AS owner_label,
       concat(t.assigned_branch_id, '--', o.name) AS branch_label,
       concat(t.collection_id, '--', c.description) AS collection,
       concat(t.shelf_location_id, '--', shelf.description) AS shelf_location,
       concat(t.material_type_id, '--', m.description) AS material_type,
       concat(t.loan_period_code_id, '--', l.description) AS loan_period,
       concat(t.fine_code_id, '--', f.description) AS fine_code,
       concat(t.statistical_code_id, '--', stat.description) AS statistical_code,
       o.organization_id IS NOT NULL AND c.code_id IS NOT NULL AND shelf.code_id IS NOT NULL AND m.code_id IS NOT NULL
           AND l.code_id IS NOT NULL AND f.code_id IS NOT NULL AND stat.code_id IS NOT NULL AS all_known,
       t.renewal_limit, t.name_of_piece, t.call_number_prefix, t.classification_number, t.cutter_number,
       t.call_number_suffix, t.copy_number, t.loanable_outside_system, t.holdable, t.holdable_by_branch
FROM templates t
LEFT JOIN organizations o ON o.organization_id = t.assigned_branch_id
LEFT JOIN codes c ON c.code_table = 'collection' AND c.code_id = t.collection_id
LEFT JOIN codes m ON m.code_table = 'material_type' AND m.code_id = t.material_type_id
LEFT JOIN codes l ON l.code_table = 'loan_period_code' AND l.code_id = t.loan_period_code_id
LEFT JOIN codes f ON f.code_table = 'fine_code' AND f.code_id = t.fine_code_id
LEFT JOIN code_tables shelf ON shelf.code_table = 'shelf_location' AND shelf.scope_id = t.assigned_branch_id
 AND shelf.code_id = t.shelf_location_id
LEFT JOIN code_tables stat ON stat.code_table = 'statistical_code' AND stat.scope_id = t.assigned_branch_id
 AND stat.code_id = t.statistical_code_id
