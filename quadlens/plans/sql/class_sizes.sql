-- Per class: distinct instances and type quads.
SELECT q.object AS class, count(DISTINCT q.subject) AS n_instances, count(*) AS n_type_quads
FROM quad_store q WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
GROUP BY 1
