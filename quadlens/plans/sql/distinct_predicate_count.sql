-- Number of distinct predicate terms.
SELECT count(*) AS n_predicates FROM (SELECT DISTINCT q.predicate FROM quad_store q)
