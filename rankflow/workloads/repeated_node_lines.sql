-- Nodes that start two or more adjacency lines.
SELECT t[1] AS node, CAST(count(*) AS BIGINT) AS line_count, list_sort(list(line_id)) AS line_ids,
       CAST(sum(len(t) - 1) AS BIGINT) AS out_degree
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM link_lines)
WHERE len(t) > 0
GROUP BY t[1]
HAVING count(*) >= 2
