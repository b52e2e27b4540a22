-- Quads stored more than once.
SELECT q.subject AS subject, q.predicate AS predicate, q.object AS object, q.graph AS graph, count(*) AS n
FROM quad_store q GROUP BY ALL HAVING count(*) >= 2
