-- Raw double-quoted href targets of every page, in order.
WITH m AS (
  SELECT page_id, url, regexp_extract_all(html, 'href="([^" \t\n\r\f]+)"', 1) AS hrefs
  FROM pages WHERE url IS NOT NULL AND html IS NOT NULL)
SELECT page_id, CAST(generate_subscripts(hrefs, 1) AS INTEGER) AS ordinal, url AS src, unnest(hrefs) AS dst FROM m
