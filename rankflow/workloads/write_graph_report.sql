-- The five labelled report lines of the adjacency text.
WITH d AS (
  SELECT len(t) - 1 AS k FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM link_lines) WHERE len(t) > 0),
p AS (SELECT sum(k) AS e, count(*) AS n, min(k) AS lo, max(k) AS hi FROM d)
SELECT 1 AS position, 'number of edges ' || chr(9) || CAST(e AS VARCHAR) AS line FROM p
UNION ALL SELECT 2, 'number of nodes ' || chr(9) || CAST(n AS VARCHAR) FROM p
UNION ALL SELECT 3, 'Minimum out-degree  ' || chr(9) || CAST(lo AS VARCHAR) FROM p
UNION ALL SELECT 4, 'Maximum out-degree  ' || chr(9) || CAST(hi AS VARCHAR) FROM p
UNION ALL SELECT 5, 'Average out-degree  ' || chr(9) || CAST(e // n AS VARCHAR) || '.0' FROM p
