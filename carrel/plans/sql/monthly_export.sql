WITH copies AS (
    SELECT i.*, o.name FROM item_records i JOIN organizations o ON o.organization_id = i.assigned_branch_id
), counts (report, branch_id, branch_name, label, total) AS (
    SELECT 'Bib_Count_202412', assigned_branch_id, name, NULL::VARCHAR, count(DISTINCT bib_id)
    FROM copies JOIN bibs USING (bib_id)
    WHERE bibs.record_status_id = 1
    GROUP BY assigned_branch_id, name
    UNION ALL
    SELECT 'Item_Count_202412', NULL, name, description, count(*)
    FROM copies JOIN code_tables
      ON code_table = 'statistical_code' AND scope_id = assigned_branch_id AND code_id = statistical_code_id
    WHERE record_status_id = 1 AND NOT ill_flag AND item_status_id NOT IN (7, 10, 11)
    GROUP BY name, description
    UNION ALL
    SELECT 'Patron_Count_202412', NULL, name, description, count(*)
    FROM patrons
    JOIN organizations USING (organization_id)
    JOIN code_tables ON code_table = 'patron_code' AND scope_id IS NULL AND code_id = patron_code_id
    WHERE record_status_id = 1 AND expiration_date >= '2022-01-15'
    GROUP BY name, description
    UNION ALL
    SELECT 'ShelfLocation_Count_202412', NULL, name, description, count(*)
    FROM copies LEFT JOIN code_tables
      ON code_table = 'shelf_location' AND scope_id = assigned_branch_id AND code_id = shelf_location_id
    WHERE record_status_id = 1 AND NOT ill_flag AND assigned_branch_id NOT IN (24, 39)
    GROUP BY name, description
)
SELECT report, branch_id, nullif(branch_name, '') AS branch_name, nullif(label, '') AS label, total FROM counts
