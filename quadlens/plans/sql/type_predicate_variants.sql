-- Predicates passing the loose type test that are not the rdf:type IRI term.
SELECT q.predicate AS predicate, count(*) AS n
FROM quad_store q
WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND NOT (q.predicate.kind = 'iri'
                  AND q.predicate.value = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
GROUP BY 1
