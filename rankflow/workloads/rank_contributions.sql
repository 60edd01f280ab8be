-- One rank share per listed out-link of the saved state.
WITH s AS (
  SELECT t[1] AS node, CAST(t[2] AS DOUBLE) AS rank, t[3:] AS nb
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM rank_state_lines) WHERE len(t) > 0)
SELECT node AS src, unnest(nb) AS dst, rank / len(nb) AS contribution FROM s WHERE len(nb) > 0
