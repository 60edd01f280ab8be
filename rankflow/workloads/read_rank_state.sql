-- Saved rank-state lines as typed rows.
SELECT line_id, t[1] AS node, CAST(t[2] AS DOUBLE) AS rank, t[3:] AS neighbors
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM rank_state_lines)
WHERE len(t) > 0
