-- Object literal occurrences per language tag, null tag as one group.
SELECT q.object.lang AS lang, count(*) AS n
FROM quad_store q
WHERE q.object.kind = 'literal'
GROUP BY 1
