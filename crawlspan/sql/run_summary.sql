-- Per crawl run: fetches by status class, URLs first fetched in it, and its settings.
WITH d AS (SELECT DISTINCT * FROM fetch_results),
per_run AS (
  SELECT run_id, count(*) AS n_fetches,
         count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS n_2xx,
         count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS n_3xx,
         count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_4xx,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx,
         count(*) FILTER (WHERE status IS NULL) AS n_error
  FROM d GROUP BY run_id
),
first_run AS (SELECT url, min(run_id) AS run_id FROM d GROUP BY url),
new_urls AS (SELECT run_id, count(*) AS n_new_urls FROM first_run GROUP BY run_id)
SELECT r.run_id,
       coalesce(n_fetches, 0) AS n_fetches, coalesce(n_2xx, 0) AS n_2xx, coalesce(n_3xx, 0) AS n_3xx,
       coalesce(n_4xx, 0) AS n_4xx, coalesce(n_5xx, 0) AS n_5xx, coalesce(n_error, 0) AS n_error,
       coalesce(n_new_urls, 0) AS n_new_urls, r.max_depth, r.ended_at IS NULL AS stopped
FROM crawl_runs r
LEFT JOIN per_run USING (run_id)
LEFT JOIN new_urls USING (run_id)
