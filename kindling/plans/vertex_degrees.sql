WITH e AS (
  SELECT * FROM graph_edges
  WHERE src IN (SELECT id FROM graph_vertices) AND dst IN (SELECT id FROM graph_vertices)
)
SELECT v.id, coalesce(i.c, 0) AS in_degree, coalesce(o.c, 0) AS out_degree
FROM (SELECT DISTINCT id FROM graph_vertices) v
LEFT JOIN (SELECT dst, count(*) AS c FROM e GROUP BY dst) i ON i.dst = v.id
LEFT JOIN (SELECT src, count(*) AS c FROM e GROUP BY src) o ON o.src = v.id
