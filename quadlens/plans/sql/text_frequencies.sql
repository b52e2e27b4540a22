-- Occurrences of each English text.
SELECT q.object.value AS text, count(*) AS n
FROM quad_store q
WHERE q.object.kind = 'literal' AND q.object.lang = 'en'
GROUP BY 1
