-- Language tags differing only in ASCII case.
WITH s AS (
  SELECT q.object.lang AS lang, count(*) AS n FROM quad_store q
  WHERE q.object.kind = 'literal' AND q.object.lang IS NOT NULL GROUP BY 1)
SELECT tag_lower, list(lang ORDER BY lang) AS spellings, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT translate(lang, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag_lower,
             lang, n FROM s)
GROUP BY 1
HAVING count(*) >= 2
