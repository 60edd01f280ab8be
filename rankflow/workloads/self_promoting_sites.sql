-- Rank of each host, and what its pages get when links between hosts pass nothing on.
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
fin AS (SELECT * FROM pr WHERE step = (SELECT max(step) FROM pr)),
host_of AS (SELECT DISTINCT node, host FROM link_nodes),
own(step, node, rank, delta) AS (
  SELECT 0, node, CAST(CASE WHEN node IN (SELECT node FROM decl) THEN 1 ELSE 0 END AS DOUBLE), CAST(1 AS DOUBLE) FROM v
  UNION ALL
  SELECT p.step + 1, p.node,
         coalesce(c.s, 0) * CAST(0.85 AS DOUBLE) + (1 - CAST(0.85 AS DOUBLE)),
         abs(coalesce(c.s, 0) * CAST(0.85 AS DOUBLE) + (1 - CAST(0.85 AS DOUBLE)) - p.rank)
  FROM own p
  LEFT JOIN (
    SELECT e.dst, sum(r.rank / deg.k) AS s
    FROM own r JOIN e ON e.src = r.node JOIN deg ON deg.src = r.node
    JOIN host_of hs ON hs.node = e.src JOIN host_of ht ON ht.node = e.dst AND ht.host = hs.host
    GROUP BY e.dst) c ON c.dst = p.node
  WHERE p.step < 59 AND (SELECT max(delta) FROM own) > 0.001),
own_fin AS (SELECT * FROM own WHERE step = (SELECT max(step) FROM own)),
linking AS (
  SELECT ht.host, count(DISTINCT hs.host) AS n
  FROM e JOIN host_of hs ON hs.node = e.src JOIN host_of ht ON ht.node = e.dst WHERE hs.host <> ht.host GROUP BY ht.host)
SELECT h.host, count(*) AS pages, sum(f.rank) AS rank, sum(o.rank) AS own_rank, coalesce(any_value(l.n), 0) AS linking_hosts
FROM host_of h JOIN fin f ON f.node = h.node JOIN own_fin o ON o.node = h.node LEFT JOIN linking l ON l.host = h.host
GROUP BY h.host
