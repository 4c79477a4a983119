WITH f AS (
  SELECT DISTINCT src, dst FROM (SELECT * FROM graph_edges
  WHERE src IN (SELECT id FROM graph_vertices) AND dst IN (SELECT id FROM graph_vertices)) WHERE relationship = 'friend' AND src <> dst
)
SELECT f1.src AS id, count(*) AS n_mutual_friends
FROM f f1 JOIN f f2 ON f1.src = f2.dst AND f1.dst = f2.src
GROUP BY f1.src
