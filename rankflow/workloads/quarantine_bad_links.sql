-- Crawled links that cannot become adjacency-text edges, with the first failing reason.
WITH u AS (SELECT link_id, any_value(src) AS src, any_value(dst) AS dst FROM web_links GROUP BY link_id),
r AS (
  SELECT link_id, src, dst,
         CASE WHEN dst IS NULL THEN 'null_dst'
              WHEN src = '' OR dst = '' THEN 'empty_id'
              WHEN regexp_matches(src, '[ \t\n\r\f]') OR regexp_matches(dst, '[ \t\n\r\f]') THEN 'whitespace_in_id'
         END AS reason
  FROM u)
SELECT * FROM r WHERE reason IS NOT NULL
