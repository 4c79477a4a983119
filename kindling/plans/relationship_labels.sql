SELECT l.label, count(*) AS n_edges
FROM graph_edges e
JOIN (VALUES ('follow', 'one-way'), ('friend', 'mutual')) AS l(relationship, label) ON e.relationship = l.relationship
GROUP BY l.label
