-- The five most frequent English texts, ties by text.
SELECT CAST(row_number() OVER (ORDER BY n DESC, text) AS INTEGER) AS rank, text, n
FROM (SELECT q.object.value AS text, count(*) AS n FROM quad_store q
      WHERE q.object.kind = 'literal' AND q.object.lang = 'en' GROUP BY 1)
ORDER BY n DESC, text
LIMIT 5
