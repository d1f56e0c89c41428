SELECT 'created_final' AS selection, bib_id FROM bibs WHERE record_status_id = 1 AND year(creation_date) = 2024
UNION ALL
SELECT 'by_creator', bib_id FROM bibs WHERE creator_id IN (44, 45)
UNION ALL
SELECT 'provisional', bib_id FROM bibs WHERE record_status_id = 2
UNION ALL
SELECT 'encoding_level', bib_id FROM bibs WHERE lower(rtrim(marc_bib_encoding_level, ' ')) = 'z'
UNION ALL
SELECT 'import_file', bib_id FROM bibs WHERE lower(rtrim(imported_file_name, ' ')) = 'load_07.mrc'
UNION ALL
SELECT 'other_day', bib_id
FROM bibs
WHERE creation_date::DATE <> '2022-08-24' AND bib_id IN (SELECT bib_id FROM bib_tags WHERE len(subfields) > 0)
