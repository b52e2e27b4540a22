-- Predicate and class IRIs per namespace, longest known namespace first.
WITH iris AS (
  SELECT 'predicate' AS role, q.predicate.value AS iri FROM quad_store q WHERE q.predicate.kind = 'iri'
  UNION ALL
  SELECT 'class', q.object.value FROM quad_store q
  WHERE q.predicate.kind = 'iri' AND q.predicate.value = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
    AND q.object.kind = 'iri'),
known AS (SELECT namespace, min(prefix) AS prefix FROM ns_prefixes GROUP BY 1),
d AS (SELECT role, iri, count(*) AS n FROM iris GROUP BY 1, 2),
m AS (
  SELECT d.role, d.iri, d.n,
         (SELECT k.namespace FROM known k WHERE starts_with(d.iri, k.namespace)
          ORDER BY length(k.namespace) DESC LIMIT 1) AS ns
  FROM d),
r AS (
  SELECT role, iri, n,
         coalesce(ns, CASE WHEN regexp_matches(iri, '[#/]') THEN regexp_extract(iri, '^(.*[#/])', 1) ELSE iri END) AS namespace,
         ns
  FROM m)
SELECT role, r.namespace AS namespace, max(k.prefix) AS prefix, CAST(sum(n) AS BIGINT) AS n_quads, count(*) AS n_terms
FROM r LEFT JOIN known k ON k.namespace = r.ns
GROUP BY 1, 2
