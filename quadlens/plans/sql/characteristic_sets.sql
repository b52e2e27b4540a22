-- Subjects grouped by their exact predicate set.
SELECT predicates, count(*) AS n_subjects, CAST(sum(n) AS BIGINT) AS n_quads
FROM (SELECT q.subject, list_sort(list_distinct(list(q.predicate.value))) AS predicates,
             count(*) AS n
      FROM quad_store q GROUP BY q.subject)
GROUP BY predicates
