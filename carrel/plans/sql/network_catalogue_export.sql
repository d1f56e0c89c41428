WITH offered AS (
    SELECT bib_id, count(*) AS copies, count(*) FILTER (item_status_id = 1) AS available,
           count(DISTINCT assigned_branch_id) AS branches
    FROM item_records
    WHERE record_status_id = 1 AND loanable_outside_system AND item_status_id IN (1, 2, 3, 4, 6)
      AND material_type_id NOT IN (5, 6, 17, 21, 22)
    GROUP BY ALL
), marc AS (
    SELECT bib_id, count(*) AS tag_count,
           string_agg(
               concat(tag_number, array_to_string([concat('$', part.subfield, part.data) FOR part IN subfields], '')),
               chr(10) ORDER BY tag_number NULLS LAST, tag_id
           ) AS marc_text
    FROM bib_tags
    GROUP BY ALL
)
SELECT bib_id, browse_title AS title, coalesce(tag_count, 0) AS tag_count, copies, available, branches,
       coalesce(marc_text, '') AS marc_text
FROM bibs JOIN offered USING (bib_id) LEFT JOIN marc USING (bib_id)
WHERE record_status_id = 1
