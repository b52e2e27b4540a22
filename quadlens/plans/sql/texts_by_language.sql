-- Texts of object literals tagged exactly 'en'.
SELECT q.object.value AS text
FROM quad_store q
WHERE q.object.kind = 'literal' AND q.object.lang = 'en'
