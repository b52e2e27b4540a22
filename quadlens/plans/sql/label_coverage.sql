-- Per class: instances with an rdfs:label literal.
WITH i AS (SELECT DISTINCT q.subject AS subject, q.object AS class FROM quad_store q WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
l AS (SELECT DISTINCT q.subject AS subject FROM quad_store q
      WHERE q.predicate.kind = 'iri' AND q.predicate.value = 'http://www.w3.org/2000/01/rdf-schema#label'
        AND q.object.kind = 'literal')
SELECT i.class AS class, count(*) AS n_instances, count(l.subject) AS n_labelled,
       count(l.subject) / count(*) AS share
FROM i LEFT JOIN l ON i.subject IS NOT DISTINCT FROM l.subject
GROUP BY 1
