-- Pairs of IRI predicates of property quads used by the same subject.
WITH u AS (SELECT DISTINCT q.subject AS subject, q.predicate.value AS p FROM quad_store q
           WHERE lower(q.predicate.value) != 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
             AND q.predicate.kind = 'iri')
SELECT a.p AS predicate_a, b.p AS predicate_b, count(*) AS n_subjects
FROM u a JOIN u b ON a.subject IS NOT DISTINCT FROM b.subject AND a.p < b.p
GROUP BY 1, 2
