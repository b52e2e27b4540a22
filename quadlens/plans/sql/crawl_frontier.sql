-- Linked web documents never fetched with status 200.
WITH l AS (
  SELECT split_part(q.object.value, '#', 1) AS document, q.graph AS graph
  FROM quad_store q
  WHERE q.object.kind = 'iri'
    AND (starts_with(q.object.value, 'http://') OR starts_with(q.object.value, 'https://')))
SELECT document,
       lower(regexp_replace(regexp_replace(regexp_extract(document, '^[^:/?#]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host,
       count(*) AS n_refs, count(DISTINCT graph) AS n_graphs
FROM l
WHERE document NOT IN (SELECT graph_iri FROM crawl_fetches WHERE http_status = 200)
GROUP BY document
