-- Per class, the sorted bag of predicates of its type x property pairs.
WITH t AS (
  SELECT q.subject AS subject, q.object AS class FROM quad_store q
  WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
p AS (
  SELECT q.subject AS subject, q.predicate AS predicate FROM quad_store q
  WHERE lower(q.predicate.value) <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
SELECT t.class AS class,
       list(p.predicate ORDER BY p.predicate.value NULLS FIRST, p.predicate.kind NULLS FIRST,
            p.predicate.lang NULLS FIRST, p.predicate.datatype NULLS FIRST) AS predicates
FROM t JOIN p ON t.subject IS NOT DISTINCT FROM p.subject
GROUP BY 1
