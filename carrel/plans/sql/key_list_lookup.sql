WITH numbers AS (
    SELECT key_kind, TRY_CAST(trim(key_text, ' ') AS BIGINT) AS id
    FROM key_lists
    WHERE regexp_full_match(key_text, ' *[0-9]+ *')
), barcodes AS (
    SELECT key_kind, lower(rtrim(key_text, ' ')) AS folded FROM key_lists WHERE rtrim(key_text, ' ') <> ''
)
SELECT key_kind, bib_id AS record_id FROM bibs JOIN numbers ON key_kind = 'bib_id' AND id = bib_id
UNION
SELECT key_kind, item_id FROM item_records JOIN numbers ON key_kind = 'item_id' AND id = item_id
UNION
SELECT key_kind, item_id
FROM item_records JOIN barcodes ON key_kind = 'item_barcode' AND folded = lower(rtrim(barcode, ' '))
UNION
SELECT key_kind, patron_id
FROM patrons JOIN barcodes ON key_kind = 'patron_barcode' AND folded = lower(rtrim(barcode, ' '))
