-- Continue the saved run from its saved step at damping 0.85 until settled or step 59.
WITH RECURSIVE
s AS (
  SELECT t[1] AS node, CAST(t[2] AS DOUBLE) AS rank, t[3:] AS nb
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM rank_state_lines) WHERE len(t) > 0),
saved AS (SELECT max(saved_step) AS s FROM rank_state_lines),
e AS (SELECT node AS src, unnest(nb) AS dst FROM s),
deg AS (SELECT src, count(*) AS k FROM e GROUP BY src),
v AS (SELECT node FROM s UNION SELECT dst FROM e),
pr(step, node, rank, delta) AS (
  SELECT (SELECT s FROM saved), v.node, coalesce(s.rank, 0.0), CAST(1 AS DOUBLE) FROM v LEFT JOIN s ON s.node = v.node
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
SELECT node, rank, CAST(step AS INTEGER) AS last_step, (SELECT max(delta) FROM fin) <= 0.001 AS converged FROM fin
