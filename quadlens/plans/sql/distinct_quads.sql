-- The quad bag as a set.
SELECT DISTINCT q.subject AS subject, q.predicate AS predicate, q.object AS object, q.graph AS graph
FROM quad_store q
