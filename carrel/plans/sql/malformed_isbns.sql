WITH unlabelled AS (
    SELECT bib_id, isbn, regexp_replace(upper(isbn), '^ *(ISBN(-?1[03][: ])?[: ]*)?', '') AS written
    FROM (SELECT bib_id, unnest(isbns) AS isbn FROM bibs)
    WHERE isbn IS NOT NULL
), entries AS (
    SELECT bib_id, isbn,
           translate(coalesce(
               nullif(regexp_extract(written, '^(97[89]([ -]*[0-9]){10})-*([^0-9X-]|$)', 1), ''),
               nullif(regexp_extract(written, '^([0-9]([ -]*[0-9]){8}[ -]*[0-9X])-*([^0-9X-]|$)', 1), ''),
               regexp_extract(written, '^[0-9][0-9-]*X?')
           ), '- ', '') AS bare_isbn,
           [strpos('123456789X', sign) FOR sign IN string_split(bare_isbn, '')] AS digits
    FROM unlabelled
), checked AS (
    SELECT bib_id, isbn, bare_isbn,
           CASE WHEN NOT regexp_matches(isbn, '[1-9]') THEN 'filler'
                WHEN NOT regexp_full_match(bare_isbn, '[0-9]{9}[0-9X]|[0-9]{13}') THEN 'wrong_length'
                WHEN len(digits) = 10 AND list_sum([digits[n] * n FOR n IN range(1, 11)]) % 11 <> 0
                  OR len(digits) = 13 AND list_sum([digits[n] * (3 - n % 2 * 2) FOR n IN range(1, 14)]) % 10 <> 0
                    THEN 'bad_check_digit'
                WHEN isbn <> bare_isbn THEN 'untidy' END AS problem
    FROM entries
)
SELECT * FROM checked WHERE problem IS NOT NULL
