-- One step at damping 0.85 of the crawled link graph from its initial ranks.
WITH u AS (SELECT link_id, any_value(src) AS src, any_value(dst) AS dst FROM web_links GROUP BY link_id),
e AS (SELECT src, dst FROM u WHERE dst IS NOT NULL),
decl AS (SELECT node FROM link_nodes UNION SELECT src FROM e),
deg AS (SELECT src, count(*) AS k FROM e GROUP BY src),
adj AS (SELECT src AS node, list_sort(list(dst)) AS nb FROM e GROUP BY src),
i AS (SELECT e.dst AS node, sum(1.0 / deg.k) AS inbound FROM e JOIN deg ON deg.src = e.src GROUP BY e.dst),
v AS (SELECT node FROM decl UNION SELECT dst FROM e)
SELECT v.node,
       coalesce(i.inbound, 0.0) * CAST(0.85 AS DOUBLE) + (1 - CAST(0.85 AS DOUBLE)) AS rank,
       CASE WHEN v.node IN (SELECT node FROM decl) THEN 1.0 ELSE 0.0 END AS previous_rank,
       coalesce(adj.nb, CAST([] AS VARCHAR[])) AS neighbors
FROM v LEFT JOIN i ON i.node = v.node LEFT JOIN adj ON adj.node = v.node
