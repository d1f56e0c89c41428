SELECT isbn, count(*) AS occurrences
FROM (SELECT unnest(isbns) AS isbn FROM bibs)
GROUP BY ALL
HAVING count(isbn) > 1
