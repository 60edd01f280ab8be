-- Final ranks once links that misspell a known page point at it, and how many links each page won back.
WITH RECURSIVE
u AS (SELECT link_id, any_value(src) AS src, any_value(dst) AS dst FROM web_links GROUP BY link_id),
raw AS (SELECT src, dst FROM u WHERE dst IS NOT NULL),
decl AS (SELECT node FROM link_nodes UNION SELECT src FROM raw),
spelt AS (
  SELECT regexp_replace(lower(regexp_replace(node, '[ \t\n\r\f]', '', 'g')), '/+$', '') AS key, min(node) AS page FROM decl GROUP BY 1),
misspelt AS (
  SELECT r.dst, s.page FROM (SELECT DISTINCT dst FROM raw WHERE dst NOT IN (SELECT node FROM decl)) r
  JOIN spelt s ON s.key = regexp_replace(lower(regexp_replace(r.dst, '[ \t\n\r\f]', '', 'g')), '/+$', '')),
e AS (SELECT src, coalesce(page, raw.dst) AS dst, page IS NOT NULL AS replaced FROM raw LEFT JOIN misspelt m ON m.dst = raw.dst),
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
fin AS (SELECT * FROM pr WHERE step = (SELECT max(step) FROM pr)),
won AS (SELECT dst, count(*) AS n FROM e WHERE replaced GROUP BY dst)
SELECT node, rank, coalesce(n, 0) AS repaired_links FROM fin LEFT JOIN won ON won.dst = fin.node
