WITH entries AS (
    SELECT * FROM (SELECT bib_id, unnest(isbns) AS isbn FROM bibs) WHERE isbn IS NOT NULL
), shared AS (
    SELECT isbn FROM entries GROUP BY ALL HAVING count(DISTINCT bib_id) > 1
), faults AS (
    SELECT bib_id,
           bib_id NOT IN (SELECT bib_id FROM bib_tags WHERE tag_number IN (6, 7)) AS uncontrolled,
           bib_id NOT IN (SELECT bib_id FROM bib_tags WHERE tag_number IN (264, 300, 650)) AS brief,
           bib_id IN (SELECT bib_id FROM entries JOIN shared USING (isbn)) AS shares,
           bib_id IN (SELECT bib_id FROM entries GROUP BY bib_id, isbn HAVING count(*) > 1) AS repeats
    FROM bibs
)
SELECT branch_id, count(*) AS bibs, count(*) FILTER (uncontrolled) AS no_control_fields,
       count(*) FILTER (brief) AS minimal, count(*) FILTER (shares) AS shared_isbn,
       count(*) FILTER (repeats) AS repeated_isbn,
       count(*) FILTER (NOT (uncontrolled OR brief OR shares OR repeats)) AS clean
FROM (SELECT DISTINCT bib_id, assigned_branch_id AS branch_id FROM item_records WHERE assigned_branch_id IS NOT NULL)
JOIN faults USING (bib_id)
GROUP BY ALL
