-- Out-degree of every non-blank adjacency line.
SELECT line_id, t[1] AS node, CAST(len(t) - 1 AS BIGINT) AS out_degree
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM link_lines)
WHERE len(t) > 0
