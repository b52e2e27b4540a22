-- Share of each class's instances using each predicate.
WITH i AS (SELECT DISTINCT q.subject AS subject, q.object AS class FROM quad_store q WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
u AS (SELECT DISTINCT q.subject AS subject, q.predicate AS predicate FROM quad_store q WHERE NOT (lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')),
n AS (SELECT class, count(*) AS n_instances FROM i GROUP BY 1)
SELECT i.class AS class, u.predicate AS predicate, max(n.n_instances) AS n_instances,
       count(*) AS n_using, count(*) / max(n.n_instances) AS coverage
FROM i JOIN u ON i.subject IS NOT DISTINCT FROM u.subject
       JOIN n ON i.class IS NOT DISTINCT FROM n.class
GROUP BY 1, 2
