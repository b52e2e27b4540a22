-- Length profile of object literal texts per tag, in code points.
SELECT lang, count(*) AS n, count(*) FILTER (WHERE len = 0) AS n_empty,
       min(len) AS min_chars, max(len) AS max_chars, avg(len) AS avg_chars
FROM (SELECT q.object.lang AS lang, CAST(length(q.object.value) AS BIGINT) AS len
      FROM quad_store q WHERE q.object.kind = 'literal')
GROUP BY 1
