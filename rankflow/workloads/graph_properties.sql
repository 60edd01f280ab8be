-- Edge count, declared-page count and out-degree range and averages of the crawled link table.
WITH u AS (SELECT link_id, any_value(src) AS src, any_value(dst) AS dst FROM web_links GROUP BY link_id),
e AS (SELECT src, dst FROM u WHERE dst IS NOT NULL),
decl AS (SELECT node FROM link_nodes UNION SELECT src FROM e),
d AS (SELECT decl.node, count(e.src) AS k FROM decl LEFT JOIN e ON e.src = decl.node GROUP BY decl.node)
SELECT CAST(coalesce(sum(k), 0) AS BIGINT) AS num_edges, CAST(count(*) AS BIGINT) AS num_nodes,
       CAST(min(k) AS BIGINT) AS min_out_degree, CAST(max(k) AS BIGINT) AS max_out_degree,
       CAST(CASE WHEN count(*) > 0 THEN sum(k) // count(*) ELSE 0 END AS DOUBLE) AS avg_out_degree,
       CAST(CASE WHEN count(*) > 0 THEN sum(k) / count(*) ELSE 0 END AS DOUBLE) AS avg_out_degree_exact
FROM d
