-- Every edge with weight / total weight leaving its source (null when that total is 0).
WITH t AS (SELECT src, sum(weight) AS total FROM graph_edges GROUP BY src)
SELECT e.src, e.dst, e.weight, CASE WHEN t.total <> 0 THEN e.weight / t.total END AS probability
FROM graph_edges e JOIN t ON e.src = t.src
