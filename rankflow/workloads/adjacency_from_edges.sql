-- One sorted adjacency list per declared page of the crawled link table.
WITH u AS (SELECT link_id, any_value(src) AS src, any_value(dst) AS dst FROM web_links GROUP BY link_id),
e AS (SELECT src, dst FROM u WHERE dst IS NOT NULL),
decl AS (SELECT node FROM link_nodes UNION SELECT src FROM e)
SELECT d.node, list_sort(coalesce(list(e.dst) FILTER (WHERE e.dst IS NOT NULL), CAST([] AS VARCHAR[]))) AS neighbors
FROM decl d LEFT JOIN e ON e.src = d.node
GROUP BY d.node
