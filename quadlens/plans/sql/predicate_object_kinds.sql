-- Per predicate, object kind and literal datatype: quads, distinct objects, share of the predicate's quads.
WITH counted AS (
    SELECT q.predicate AS predicate, q.object.kind AS object_kind,
           CASE WHEN q.object.kind = 'literal' THEN q.object.datatype END AS datatype,
           count(*) AS n_quads, count(DISTINCT q.object) AS n_objects
    FROM quad_store q
    GROUP BY 1, 2, 3
)
SELECT predicate, object_kind, datatype, n_quads, n_objects,
       n_quads / sum(n_quads) OVER (PARTITION BY predicate) AS share
FROM counted
