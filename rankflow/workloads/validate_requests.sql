-- Each filed rank request checked, with the first reason for a rejection.
WITH r AS (
  SELECT request_id,
         CASE WHEN damping IS NULL THEN 'damping_missing'
              WHEN isnan(damping) THEN 'damping_nan'
              WHEN damping < 0 OR damping > 1 THEN 'damping_out_of_range'
              WHEN source_table NOT IN ('link_lines', 'web_links') THEN 'unknown_source'
              WHEN top_k < 1 THEN 'top_k_below_1'
         END AS reason
  FROM rank_requests)
SELECT request_id, reason IS NULL AS valid, reason FROM r
