-- Edge count, line count and out-degree range and averages of the adjacency text.
WITH d AS (
  SELECT len(t) - 1 AS k FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM link_lines) WHERE len(t) > 0)
SELECT CAST(coalesce(sum(k), 0) AS BIGINT) AS num_edges, CAST(count(*) AS BIGINT) AS num_nodes,
       CAST(min(k) AS BIGINT) AS min_out_degree, CAST(max(k) AS BIGINT) AS max_out_degree,
       CAST(CASE WHEN count(*) > 0 THEN sum(k) // count(*) ELSE 0 END AS DOUBLE) AS avg_out_degree,
       CAST(CASE WHEN count(*) > 0 THEN sum(k) / count(*) ELSE 0 END AS DOUBLE) AS avg_out_degree_exact
FROM d
