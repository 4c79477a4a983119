WITH e AS (
  SELECT * FROM graph_edges
  WHERE src <> dst AND src IN (SELECT id FROM graph_vertices) AND dst IN (SELECT id FROM graph_vertices)
),
f AS (SELECT DISTINCT src, dst FROM e WHERE relationship = 'follow')
SELECT a.src AS id, b.dst AS suggested_id, count(DISTINCT a.dst) AS n_via
FROM f a JOIN f b ON a.dst = b.src
WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM e WHERE e.src = a.src AND e.dst = b.dst)
GROUP BY 1, 2
