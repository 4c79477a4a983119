WITH v AS (
  SELECT id, name, age FROM (
    SELECT id, name, age, row_number() OVER (PARTITION BY id ORDER BY name, age NULLS LAST) AS rn
    FROM graph_vertices
  ) WHERE rn = 1
),
e AS (
  SELECT * FROM graph_edges
  WHERE src IN (SELECT id FROM graph_vertices) AND dst IN (SELECT id FROM graph_vertices)
)
SELECT e1.src AS a_id, e1.dst AS b_id, e1.relationship AS e_relationship, e2.relationship AS e2_relationship,
       va.name AS a_name, vb.name AS b_name
FROM e e1
JOIN e e2 ON e1.dst = e2.src AND e2.dst = e1.src
JOIN v va ON va.id = e1.src
JOIN v vb ON vb.id = e1.dst
