-- Adjacency of the crawled links after all days are merged: equals one rebuild from the whole table.
WITH u AS (
  SELECT link_id, any_value(src) AS src, any_value(dst) AS dst, any_value(ingested_at) AS ingested_at
  FROM web_links GROUP BY link_id)
SELECT src AS node, list_sort(list(dst)) AS neighbors, CAST(count(*) AS BIGINT) AS out_degree, max(ingested_at) AS last_ingested_at
FROM u WHERE dst IS NOT NULL GROUP BY src
