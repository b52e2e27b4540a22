-- Triples asserted by two or more distinct graphs.
SELECT q.subject AS subject, q.predicate AS predicate, q.object AS object, count(DISTINCT q.graph) AS n_graphs
FROM quad_store q WHERE q.graph IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT q.graph) >= 2
