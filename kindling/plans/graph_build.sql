WITH v AS (
  SELECT id, name, age FROM (
    SELECT id, name, age, row_number() OVER (PARTITION BY id ORDER BY name, age NULLS LAST) AS rn
    FROM graph_vertices
  ) WHERE rn = 1
)
SELECT e.src, e.dst, e.relationship, s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age
FROM graph_edges e JOIN v s ON e.src = s.id JOIN v d ON e.dst = d.id
