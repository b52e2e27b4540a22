-- Per graph: size, distinct subjects and predicates, literals, type quads.
SELECT q.graph AS graph, count(*) AS n_quads, count(DISTINCT q.subject) AS n_subjects,
       count(DISTINCT q.predicate) AS n_predicates,
       count(*) FILTER (WHERE q.object.kind = 'literal') AS n_literals,
       count(*) FILTER (WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type') AS n_type_quads
FROM quad_store q
GROUP BY 1
