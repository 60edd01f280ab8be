-- Summed rank shares received per node from the saved state.
WITH s AS (
  SELECT t[1] AS node, CAST(t[2] AS DOUBLE) AS rank, t[3:] AS nb
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM rank_state_lines) WHERE len(t) > 0),
c AS (SELECT unnest(nb) AS dst, rank / len(nb) AS share FROM s WHERE len(nb) > 0)
SELECT dst AS node, sum(share) AS inbound FROM c GROUP BY dst
