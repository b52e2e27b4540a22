-- Objects of quads whose predicate is exactly the rdf:type IRI.
SELECT q.object AS class
FROM quad_store q
WHERE q.predicate.kind = 'iri'
  AND q.predicate.value = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
