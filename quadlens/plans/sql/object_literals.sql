-- Object literals of the store, repeats kept.
SELECT q.object.value AS text, q.object.lang AS lang, q.object.datatype AS datatype
FROM quad_store q
WHERE q.object.kind = 'literal'
