-- Size, degree range, dangling and target-only counts, and the damped run of the trade, basket and web graphs.
WITH RECURSIVE
e AS (
  SELECT 'trade' AS g, CAST(o_custkey AS VARCHAR) AS src, CAST(l_partkey AS VARCHAR) AS dst
  FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  WHERE l_quantity >= 46 AND o_custkey IS NOT NULL AND l_partkey IS NOT NULL
    AND o_custkey IN (SELECT c_custkey FROM customer)
  UNION ALL
  SELECT 'basket', src, dst FROM (
    SELECT CAST(l_partkey AS VARCHAR) AS src,
           CAST(lead(l_partkey) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber NULLS LAST, l_partkey) AS VARCHAR) AS dst
    FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL)
  WHERE dst IS NOT NULL
  UNION ALL
  SELECT 'web', url, unnest(regexp_extract_all(html, 'href="([^" \t\n\r\f]+)"', 1))
  FROM pages WHERE url IS NOT NULL AND html IS NOT NULL),
decl AS (
  SELECT DISTINCT 'trade' AS g, CAST(c_custkey AS VARCHAR) AS node FROM customer
  UNION SELECT 'basket', src FROM e WHERE g = 'basket'
  UNION SELECT DISTINCT 'web', url FROM pages WHERE url IS NOT NULL),
deg AS (SELECT g, src, count(*) AS k FROM e GROUP BY g, src),
v AS (SELECT g, node FROM decl UNION SELECT g, dst FROM e),
pr(g, step, node, rank, delta) AS (
  SELECT v.g, 0, v.node, CAST(CASE WHEN d.node IS NOT NULL THEN 1 ELSE 0 END AS DOUBLE), CAST(1 AS DOUBLE)
  FROM v LEFT JOIN decl d ON d.g = v.g AND d.node = v.node
  UNION ALL
  SELECT p.g, p.step + 1, p.node,
         coalesce(c.s, 0) * CAST(0.85 AS DOUBLE) + (1 - CAST(0.85 AS DOUBLE)),
         abs(coalesce(c.s, 0) * CAST(0.85 AS DOUBLE) + (1 - CAST(0.85 AS DOUBLE)) - p.rank)
  FROM pr p
  LEFT JOIN (
    SELECT e.g, e.dst, sum(r.rank / deg.k) AS s
    FROM pr r JOIN e ON e.g = r.g AND e.src = r.node JOIN deg ON deg.g = r.g AND deg.src = r.node
    GROUP BY e.g, e.dst) c ON c.g = p.g AND c.dst = p.node
  WHERE p.step < 59 AND p.g IN (SELECT g FROM pr GROUP BY g HAVING max(delta) > 0.001)),
last AS (SELECT g, max(step) AS step FROM pr GROUP BY g),
fin AS (SELECT pr.* FROM pr JOIN last ON last.g = pr.g AND last.step = pr.step),
best AS (
  SELECT g, node AS top_node, rank AS top_rank FROM (
    SELECT g, node, rank, row_number() OVER (PARTITION BY g ORDER BY rank DESC, node) AS rn FROM fin) WHERE rn = 1),
dd AS (SELECT d.g, d.node, coalesce(deg.k, 0) AS k FROM decl d LEFT JOIN deg ON deg.g = d.g AND deg.src = d.node),
size AS (
  SELECT g, CAST(count(*) AS BIGINT) AS declared, CAST(min(k) AS BIGINT) AS min_out_degree, CAST(max(k) AS BIGINT) AS max_out_degree,
         CAST(count(*) FILTER (WHERE k = 0) AS BIGINT) AS dangling
  FROM dd GROUP BY g),
edges AS (SELECT g, CAST(count(*) AS BIGINT) AS edges FROM e GROUP BY g),
tonly AS (SELECT v.g, CAST(count(*) AS BIGINT) AS target_only FROM v LEFT JOIN decl d ON d.g = v.g AND d.node = v.node WHERE d.node IS NULL GROUP BY v.g),
runs AS (SELECT g, CAST(max(step) AS INTEGER) AS steps, sum(rank) AS rank_sum FROM fin GROUP BY g)
SELECT s.g AS graph, s.declared, edges.edges, s.min_out_degree, s.max_out_degree, s.dangling,
       coalesce(tonly.target_only, 0) AS target_only, runs.steps, runs.rank_sum, best.top_node, best.top_rank
FROM size s JOIN edges ON edges.g = s.g JOIN runs ON runs.g = s.g JOIN best ON best.g = s.g LEFT JOIN tonly ON tonly.g = s.g
