WITH RECURSIVE entries AS (
    SELECT DISTINCT bib_id, isbn
    FROM (SELECT bib_id, unnest(isbns) AS isbn FROM bibs)
    WHERE regexp_matches(isbn, '[1-9]')
), links AS (
    SELECT DISTINCT a.bib_id AS origin, b.bib_id AS other FROM entries a JOIN entries b USING (isbn)
), reached AS (
    SELECT origin, other FROM links
    UNION
    SELECT reached.origin, links.other FROM reached JOIN links ON links.origin = reached.other
), members AS (
    SELECT origin AS bib_id, min(other) AS cluster_id, count(*) AS cluster_size,
           (SELECT count(*) FROM item_records i WHERE i.bib_id = origin) AS copies
    FROM reached
    GROUP BY origin
    HAVING count(*) > 1
)
SELECT bib_id, cluster_id, cluster_size,
       first_value(bib_id) OVER (PARTITION BY cluster_id ORDER BY copies DESC, bib_id) AS keep_bib_id
FROM members
