-- Class profile: type x property pairs per (class, predicate).
WITH t AS (
  SELECT q.subject AS subject, q.object AS class FROM quad_store q
  WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
p AS (
  SELECT q.subject AS subject, q.predicate AS predicate FROM quad_store q
  WHERE lower(q.predicate.value) <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
SELECT t.class AS class, p.predicate AS predicate, count(*) AS n
FROM t JOIN p ON t.subject IS NOT DISTINCT FROM p.subject
GROUP BY 1, 2
