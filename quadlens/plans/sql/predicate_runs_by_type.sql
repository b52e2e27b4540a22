-- Per class, the sorted distinct predicates of its type x property pairs, each with its count.
WITH t AS (
  SELECT q.subject AS subject, q.object AS class FROM quad_store q
  WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
p AS (
  SELECT q.subject AS subject, q.predicate AS predicate FROM quad_store q
  WHERE lower(q.predicate.value) <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
c AS (
  SELECT t.class AS class, p.predicate AS p, count(*) AS n
  FROM t JOIN p ON t.subject IS NOT DISTINCT FROM p.subject
  GROUP BY 1, 2)
SELECT class,
       list({'value': p.value, 'kind': p.kind, 'lang': p.lang, 'datatype': p.datatype, 'n': n}
            ORDER BY p.value NULLS FIRST, p.kind NULLS FIRST, p.lang NULLS FIRST,
                     p.datatype NULLS FIRST) AS runs
FROM c GROUP BY 1
