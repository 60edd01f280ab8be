-- The crawled link table as adjacency text: text-safe links pooled per declared page, one line each.
WITH u AS (SELECT link_id, any_value(src) AS src, any_value(dst) AS dst FROM web_links GROUP BY link_id),
k AS (
  SELECT src, dst FROM u
  WHERE dst IS NOT NULL AND src <> '' AND dst <> ''
    AND NOT regexp_matches(src, '[ \t\n\r\f]') AND NOT regexp_matches(dst, '[ \t\n\r\f]')),
decl AS (
  SELECT node FROM link_nodes WHERE node <> '' AND NOT regexp_matches(node, '[ \t\n\r\f]')
  UNION SELECT src FROM k),
a AS (
  SELECT d.node, list_sort(coalesce(list(k.dst) FILTER (WHERE k.dst IS NOT NULL), CAST([] AS VARCHAR[]))) AS neighbors
  FROM decl d LEFT JOIN k ON k.src = d.node GROUP BY d.node)
SELECT node, neighbors, array_to_string(list_prepend(node, neighbors), ' ') AS line FROM a
