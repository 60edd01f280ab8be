WITH lines AS (
  SELECT line_id, t[1] AS node, t[2:] AS neighbors
  FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM link_lines) WHERE len(t) > 0),
shares AS (SELECT unnest(neighbors) AS node, 1.0::DOUBLE / len(neighbors) AS share FROM lines),
received AS (SELECT node, sum(share) AS share FROM shares GROUP BY node),
own AS (SELECT node, arg_max(neighbors, line_id) AS neighbors FROM lines GROUP BY node)
SELECT coalesce(o.node, r.node) AS node,
       0.15 + 0.85 * coalesce(share, 0) AS rank,
       CASE WHEN o.node IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE AS previous_rank,
       coalesce(neighbors, []) AS neighbors
FROM own o FULL JOIN received r ON o.node = r.node
