SELECT bib_id, tag_id, tag_number, entry.subfield, entry.data
FROM (SELECT bib_id, tag_id, tag_number, unnest(subfields) AS entry FROM bib_tags)
UNION ALL
SELECT bib_id, tag_id, tag_number, NULL, NULL FROM bib_tags WHERE coalesce(len(subfields), 0) = 0
