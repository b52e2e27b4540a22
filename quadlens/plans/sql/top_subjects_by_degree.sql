-- The hundred subjects with the most quads.
SELECT CAST(row_number() OVER (ORDER BY n DESC, subject.value NULLS FIRST, subject.kind NULLS FIRST,
                               subject.lang NULLS FIRST, subject.datatype NULLS FIRST) AS INTEGER) AS rank,
       subject, n
FROM (SELECT q.subject AS subject, count(*) AS n FROM quad_store q GROUP BY 1)
QUALIFY rank <= 100
