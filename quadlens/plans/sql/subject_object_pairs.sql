-- Distinct subject-object pairs with their quad counts.
SELECT q.subject AS subject, q.object AS object, count(*) AS n_quads FROM quad_store q GROUP BY ALL
