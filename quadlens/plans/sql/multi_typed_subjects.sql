-- Subjects typed with two or more distinct class terms.
SELECT subject, count(*) AS n_classes, list_sort(list_distinct(list(class.value))) AS classes
FROM (SELECT DISTINCT q.subject AS subject, q.object AS class FROM quad_store q WHERE lower(q.predicate.value) = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
GROUP BY subject
HAVING count(*) >= 2
