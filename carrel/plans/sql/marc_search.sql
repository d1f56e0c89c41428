WITH fields AS (
    SELECT bib_id, tag_number, lower(rtrim(entry.subfield, ' ')) AS code, lower(entry.data) AS content
    FROM (SELECT bib_id, tag_number, unnest(subfields) AS entry FROM bib_tags)
), held AS (
    SELECT * FROM bibs WHERE bib_id IN (SELECT bib_id FROM item_records)
)
SELECT 'has_tag' AS selection, bib_id FROM bibs JOIN bib_tags USING (bib_id) WHERE tag_number = 852
UNION
SELECT 'has_subfield', bib_id FROM bibs JOIN fields USING (bib_id) WHERE tag_number = 852 AND code = 'p'
UNION
SELECT 'has_data', bib_id FROM bibs JOIN fields USING (bib_id) WHERE tag_number = 852 AND code = 'a' AND content = '36'
UNION
SELECT 'imported', bib_id
FROM bibs JOIN fields USING (bib_id)
WHERE tag_number = 852 AND code = 'a' AND content = '36'
  AND record_status_id = 2 AND imported_date >= '2024-03-25' AND imported_date < '2024-04-10'
UNION
SELECT 'held_with_isbn', bib_id
FROM held JOIN fields USING (bib_id)
WHERE tag_number = 20 AND code = 'a' AND content IS NOT NULL
UNION
SELECT 'held_by_agency', bib_id
FROM held JOIN fields USING (bib_id)
WHERE tag_number = 40 AND code = 'd' AND contains(content, 'zzauthx') AND creation_date > '2024-09-01'
