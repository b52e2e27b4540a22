-- Links between web hosts, graph host to object host.
WITH w AS (
  SELECT lower(regexp_replace(regexp_replace(regexp_extract(q.graph.value, '^[^:/?#]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS source_host,
         lower(regexp_replace(regexp_replace(regexp_extract(q.object.value, '^[^:/?#]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS target_host
  FROM quad_store q
  WHERE q.graph.kind = 'iri' AND q.object.kind = 'iri'
    AND (starts_with(q.graph.value, 'http://') OR starts_with(q.graph.value, 'https://'))
    AND (starts_with(q.object.value, 'http://') OR starts_with(q.object.value, 'https://')))
SELECT source_host, target_host, count(*) AS n FROM w WHERE source_host <> target_host GROUP BY 1, 2
