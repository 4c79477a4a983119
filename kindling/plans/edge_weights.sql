WITH e AS (
  SELECT * FROM graph_edges
  WHERE src IN (SELECT id FROM graph_vertices) AND dst IN (SELECT id FROM graph_vertices)
)
SELECT e.src, e.dst, e.relationship, CAST(1 AS DOUBLE) / o.c AS weight
FROM e JOIN (SELECT src, count(*) AS c FROM e GROUP BY src) o ON e.src = o.src
