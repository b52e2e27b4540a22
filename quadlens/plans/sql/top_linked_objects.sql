-- The hundred most linked-to object IRIs.
SELECT CAST(row_number() OVER (ORDER BY n_links DESC, iri) AS INTEGER) AS rank, iri, n_links, n_subjects
FROM (SELECT q.object.value AS iri, count(*) AS n_links, count(DISTINCT q.subject) AS n_subjects
      FROM quad_store q WHERE NOT (lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type') AND q.object.kind = 'iri' GROUP BY 1)
QUALIFY rank <= 100
