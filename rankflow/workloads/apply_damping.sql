-- New ranks at damping 0.85 from the shares received out of the saved state.
WITH s AS (
  SELECT t[1] AS node, CAST(t[2] AS DOUBLE) AS rank, t[3:] AS nb
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM rank_state_lines) WHERE len(t) > 0),
c AS (SELECT unnest(nb) AS dst, rank / len(nb) AS share FROM s WHERE len(nb) > 0),
i AS (SELECT dst AS node, sum(share) AS inbound FROM c GROUP BY dst)
SELECT coalesce(s.node, i.node) AS node,
       coalesce(i.inbound, 0.0) * CAST(0.85 AS DOUBLE) + (1 - CAST(0.85 AS DOUBLE)) AS rank,
       coalesce(s.rank, 0.0) AS previous_rank
FROM s FULL OUTER JOIN i ON s.node = i.node
