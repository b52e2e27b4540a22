-- Typed literals whose text is not a valid lexical form of a checked XML Schema datatype.
WITH t AS (
  SELECT q.subject AS subject, q.predicate AS predicate, q.object.value AS text,
         q.object.datatype AS datatype,
         regexp_replace(q.object.value, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS v,
         replace(q.object.datatype, 'http://www.w3.org/2001/XMLSchema#', '') AS dt
  FROM quad_store q
  WHERE q.object.kind = 'literal'
    AND q.object.datatype IN ('http://www.w3.org/2001/XMLSchema#integer', 'http://www.w3.org/2001/XMLSchema#decimal',
        'http://www.w3.org/2001/XMLSchema#double', 'http://www.w3.org/2001/XMLSchema#boolean',
        'http://www.w3.org/2001/XMLSchema#date', 'http://www.w3.org/2001/XMLSchema#dateTime',
        'http://www.w3.org/2001/XMLSchema#gYear'))
SELECT subject, predicate, text, datatype FROM t
WHERE NOT CASE dt
  WHEN 'integer' THEN regexp_full_match(v, '[+-]?[0-9]+')
  WHEN 'decimal' THEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  WHEN 'double' THEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN')
  WHEN 'boolean' THEN v IN ('true', 'false', '1', '0')
  WHEN 'gYear' THEN regexp_full_match(v, '-?([1-9][0-9]{3,}|0[0-9]{3})(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?')
  WHEN 'date' THEN regexp_full_match(v, '-?([1-9][0-9]{3,}|0[0-9]{3})-[0-9]{2}-[0-9]{2}(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?')
       AND try_strptime('2000-' || regexp_extract(v, '-?[0-9]+-([0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') IS NOT NULL
       AND (regexp_extract(v, '-?[0-9]+-([0-9]{2}-[0-9]{2})', 1) <> '02-29'
            OR (TRY_CAST(right(regexp_extract(v, '^-?([0-9]+)', 1), 4) AS INTEGER) % 4 = 0
                AND (TRY_CAST(right(regexp_extract(v, '^-?([0-9]+)', 1), 4) AS INTEGER) % 100 <> 0
                     OR TRY_CAST(right(regexp_extract(v, '^-?([0-9]+)', 1), 4) AS INTEGER) % 400 = 0)))
  WHEN 'dateTime' THEN regexp_full_match(v, '-?([1-9][0-9]{3,}|0[0-9]{3})-[0-9]{2}-[0-9]{2}T(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?|24:00:00(\.0+)?)(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?')
       AND try_strptime('2000-' || regexp_extract(v, '-?[0-9]+-([0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') IS NOT NULL
       AND (regexp_extract(v, '-?[0-9]+-([0-9]{2}-[0-9]{2})', 1) <> '02-29'
            OR (TRY_CAST(right(regexp_extract(v, '^-?([0-9]+)', 1), 4) AS INTEGER) % 4 = 0
                AND (TRY_CAST(right(regexp_extract(v, '^-?([0-9]+)', 1), 4) AS INTEGER) % 100 <> 0
                     OR TRY_CAST(right(regexp_extract(v, '^-?([0-9]+)', 1), 4) AS INTEGER) % 400 = 0)))
  END
