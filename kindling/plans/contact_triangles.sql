WITH ids AS (
    SELECT DISTINCT id FROM graph_vertices
),
linked AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
    FROM graph_edges
    WHERE src <> dst AND src IN (SELECT id FROM ids) AND dst IN (SELECT id FROM ids)
),
contacts AS (
    SELECT a AS id, b AS other FROM linked UNION ALL SELECT b, a FROM linked
),
triangles AS (
    SELECT x.a, x.b, y.b AS c
    FROM linked x JOIN linked y ON x.b = y.a JOIN linked z ON z.a = x.a AND z.b = y.b
),
corners AS (
    SELECT a AS id FROM triangles UNION ALL SELECT b FROM triangles UNION ALL SELECT c FROM triangles
),
counted AS (
    SELECT id, (SELECT count(*) FROM contacts c WHERE c.id = ids.id) AS n_contacts,
           (SELECT count(*) FROM corners t WHERE t.id = ids.id) AS n_triangles
    FROM ids
)
SELECT id, n_contacts, n_triangles,
       CASE WHEN n_contacts > 1 THEN n_triangles / (n_contacts * (n_contacts - 1) / 2) END AS density
FROM counted
