-- Fewest links from the home page to each node, and the smallest node of the depth before that links to it.
WITH RECURSIVE
e AS (SELECT DISTINCT src, dst FROM web_links WHERE dst IS NOT NULL),
v AS (SELECT node FROM link_nodes UNION SELECT src FROM e UNION SELECT dst FROM e),
reached(node, depth) USING KEY (node) AS (
  SELECT node, 0 FROM v WHERE node = 'https://portal.example/'
  UNION
  SELECT e.dst, r.depth + 1 FROM reached r JOIN e ON e.src = r.node
  WHERE e.dst NOT IN (SELECT node FROM recurring.reached)),
before AS (
  SELECT b.node, min(e.src) AS via
  FROM reached b JOIN e ON e.dst = b.node JOIN reached a ON a.node = e.src AND a.depth = b.depth - 1 GROUP BY b.node)
SELECT v.node, depth, via FROM v LEFT JOIN reached r ON r.node = v.node LEFT JOIN before b ON b.node = v.node
