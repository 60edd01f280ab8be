-- Declared / target-only and dangling flags with pooled out-degree and in-link count.
WITH lines AS (
  SELECT t[1] AS node, t[2:] AS nb
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM link_lines) WHERE len(t) > 0),
rows AS (
  SELECT node, true AS declared, len(nb) AS out_degree, 0 AS in_links FROM lines
  UNION ALL
  SELECT unnest(nb) AS node, false, 0, 1 FROM lines)
SELECT node, bool_or(declared) AS declared, CAST(sum(out_degree) AS BIGINT) AS out_degree,
       CAST(sum(in_links) AS BIGINT) AS in_links, sum(out_degree) = 0 AS dangling, NOT bool_or(declared) AS target_only
FROM rows GROUP BY node
