-- Subjects with quads but no type quad.
SELECT q.subject AS subject, count(*) AS n_quads
FROM quad_store q
GROUP BY q.subject
HAVING count(*) FILTER (WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type') = 0
