-- Named graphs whose sets of distinct triples are identical, with the group's smallest graph.
WITH t AS (
    SELECT DISTINCT graph, subject, predicate, object FROM quad_store WHERE graph IS NOT NULL
),
sig AS (
    SELECT graph, count(*) AS n_triples,
           list(row(subject, predicate, object) ORDER BY subject, predicate, object) AS triples
    FROM t
    GROUP BY graph
),
ranked AS (
    SELECT graph, n_triples, triples,
           row_number() OVER (PARTITION BY triples ORDER BY graph.value NULLS FIRST,
               graph.kind NULLS FIRST, graph.lang NULLS FIRST, graph.datatype NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY triples) AS n_graphs
    FROM sig
)
SELECT r.graph AS graph, m.graph AS mirror_of, r.n_triples AS n_triples, r.n_graphs AS n_graphs
FROM ranked r
JOIN ranked m ON m.triples = r.triples AND m.rn = 1
WHERE r.n_graphs >= 2
