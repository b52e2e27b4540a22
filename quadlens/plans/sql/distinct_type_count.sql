-- Number of distinct classes under the exact rdf:type test.
SELECT count(*) AS n_types FROM (
  SELECT DISTINCT q.object FROM quad_store q
  WHERE q.predicate.kind = 'iri'
    AND q.predicate.value = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
