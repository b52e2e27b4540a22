-- Per predicate: quads, distinct subjects, distinct graphs, literal objects.
SELECT q.predicate AS predicate, count(*) AS n_quads, count(DISTINCT q.subject) AS n_subjects,
       count(DISTINCT q.graph) AS n_graphs,
       count(*) FILTER (WHERE q.object.kind = 'literal') AS n_literals
FROM quad_store q
GROUP BY 1
