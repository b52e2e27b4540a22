-- Object literal occurrences per datatype, null datatype as one group.
SELECT q.object.datatype AS datatype, count(*) AS n
FROM quad_store q
WHERE q.object.kind = 'literal'
GROUP BY 1
