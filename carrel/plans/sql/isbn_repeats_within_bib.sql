SELECT isbn, bib_id, count(*) AS occurrences
FROM (SELECT bib_id, unnest(isbns) AS isbn FROM bibs)
GROUP BY ALL
HAVING count(isbn) > 1
