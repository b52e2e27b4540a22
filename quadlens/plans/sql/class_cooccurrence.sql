-- Pairs of IRI classes sharing instances.
WITH c AS (SELECT DISTINCT q.subject AS subject, q.object.value AS cls FROM quad_store q
           WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND q.object.kind = 'iri')
SELECT a.cls AS class_a, b.cls AS class_b, count(*) AS n_subjects
FROM c a JOIN c b ON a.subject IS NOT DISTINCT FROM b.subject AND a.cls < b.cls
GROUP BY 1, 2
