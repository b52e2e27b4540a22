-- Subject and predicate of every quad that is not a type quad.
SELECT q.subject AS subject, q.predicate AS predicate
FROM quad_store q
WHERE lower(q.predicate.value) <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
