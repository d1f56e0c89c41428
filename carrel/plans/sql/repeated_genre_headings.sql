SELECT bib_id, count(*) AS matches
FROM (SELECT bib_id, unnest(subfields) AS entry FROM bib_tags WHERE tag_number = 655)
JOIN bibs USING (bib_id)
WHERE lower(rtrim(entry.subfield, ' ')) = 'a' AND lower(entry.data) = 'harbour tales'
GROUP BY ALL
HAVING count(*) > 1
