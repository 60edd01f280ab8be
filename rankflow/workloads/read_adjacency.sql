-- Adjacency text lines as typed rows: first token, then the other tokens in order.
SELECT line_id, t[1] AS node, t[2:] AS neighbors
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM link_lines)
WHERE len(t) > 0
