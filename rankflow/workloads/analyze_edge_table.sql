-- Ten best pages of the crawled link table at damping 0.85, run until settled or 59 steps.
WITH RECURSIVE
u AS (SELECT link_id, any_value(src) AS src, any_value(dst) AS dst FROM web_links GROUP BY link_id),
e AS (SELECT src, dst FROM u WHERE dst IS NOT NULL),
decl AS (SELECT node FROM link_nodes UNION SELECT src FROM e),
deg AS (SELECT src, count(*) AS k FROM e GROUP BY src),
v AS (SELECT node FROM decl UNION SELECT dst FROM e),
pr(step, node, rank, delta) AS (
  SELECT 0, node, CAST(CASE WHEN node IN (SELECT node FROM decl) THEN 1 ELSE 0 END AS DOUBLE), CAST(1 AS DOUBLE) FROM v
  UNION ALL
  SELECT p.step + 1, p.node,
         coalesce(c.s, 0) * CAST(0.85 AS DOUBLE) + (1 - CAST(0.85 AS DOUBLE)),
         abs(coalesce(c.s, 0) * CAST(0.85 AS DOUBLE) + (1 - CAST(0.85 AS DOUBLE)) - p.rank)
  FROM pr p
  LEFT JOIN (
    SELECT e.dst, sum(r.rank / deg.k) AS s
    FROM pr r JOIN e ON e.src = r.node JOIN deg ON deg.src = r.node
    GROUP BY e.dst) c ON c.dst = p.node
  WHERE p.step < 59 AND (SELECT max(delta) FROM pr) > 0.001),
fin AS (SELECT * FROM pr WHERE step = (SELECT max(step) FROM pr))
SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, rank
FROM fin ORDER BY rank DESC, node LIMIT 10
