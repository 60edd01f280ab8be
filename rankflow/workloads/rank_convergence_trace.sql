-- Per step of the adjacency-text run: nodes still moving, total rank and rank held by dangling nodes.
WITH RECURSIVE
lines AS (
  SELECT t[1] AS node, t[2:] AS nb
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM link_lines) WHERE len(t) > 0),
e AS (SELECT node AS src, unnest(nb) AS dst FROM lines),
decl AS (SELECT DISTINCT node FROM lines),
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
SELECT CAST(step AS INTEGER) AS step, CAST(count(*) FILTER (WHERE delta > 0.001) AS BIGINT) AS unconverged, sum(rank) AS rank_sum,
       coalesce(sum(rank) FILTER (WHERE node NOT IN (SELECT src FROM deg)), 0) AS dangling_rank
FROM pr WHERE step >= 1 GROUP BY step
