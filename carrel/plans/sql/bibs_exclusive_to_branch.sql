SELECT bib_id, any_value(assigned_branch_id) AS branch_id, count(*) AS item_count
FROM item_records JOIN bibs USING (bib_id)
WHERE assigned_branch_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT assigned_branch_id) = 1
