-- Subject and class of type quads under the case-insensitive test.
SELECT q.subject AS subject, q.object AS class
FROM quad_store q
WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
