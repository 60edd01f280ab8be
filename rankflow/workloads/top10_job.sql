-- The ten best nodes of the saved state, ties to the smaller id.
SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, rank
FROM (
  SELECT t[1] AS node, CAST(t[2] AS DOUBLE) AS rank
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM rank_state_lines) WHERE len(t) > 0)
ORDER BY rank DESC, node
LIMIT 10
