-- Blank-node labels in subject or object position of two or more distinct graphs.
WITH occurrences AS (
    SELECT q.subject.value AS label, q.graph AS graph FROM quad_store q WHERE q.subject.kind = 'bnode'
    UNION ALL
    SELECT q.object.value AS label, q.graph AS graph FROM quad_store q WHERE q.object.kind = 'bnode'
)
SELECT label, count(DISTINCT graph) AS n_graphs, count(*) AS n_occurrences
FROM occurrences
GROUP BY label
HAVING count(DISTINCT graph) >= 2
