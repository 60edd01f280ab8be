-- Initial state of the adjacency text: rank 1.0 and pooled, sorted links per declared node.
SELECT t[1] AS node, CAST(1.0 AS DOUBLE) AS rank, list_sort(flatten(list(t[2:]))) AS neighbors
FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM link_lines)
WHERE len(t) > 0
GROUP BY t[1]
