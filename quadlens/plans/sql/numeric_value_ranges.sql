-- Value ranges of valid numeric literals per predicate and datatype.
WITH t AS (
  SELECT q.predicate AS predicate, q.object.datatype AS datatype,
         regexp_replace(q.object.value, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS v
  FROM quad_store q
  WHERE q.object.kind = 'literal'
    AND q.object.datatype IN ('http://www.w3.org/2001/XMLSchema#integer',
        'http://www.w3.org/2001/XMLSchema#decimal', 'http://www.w3.org/2001/XMLSchema#double')),
valid AS (
  SELECT * FROM t WHERE CASE datatype
    WHEN 'http://www.w3.org/2001/XMLSchema#integer' THEN regexp_full_match(v, '[+-]?[0-9]+')
    WHEN 'http://www.w3.org/2001/XMLSchema#decimal' THEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    ELSE regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN') END)
SELECT predicate, datatype, count(*) AS n_valid, min(x) AS min_value, max(x) AS max_value, avg(x) AS avg_value
FROM (SELECT predicate, datatype,
             CASE WHEN v IN ('INF', '+INF', '-INF', 'NaN') THEN NULL ELSE CAST(v AS DOUBLE) END AS x
      FROM valid)
GROUP BY 1, 2
