-- Distinct discovered URLs in key order; the first frontier_cap of run 6 are admitted.
WITH c AS (SELECT DISTINCT url, sha256(url) AS url_key FROM link_feed WHERE url IS NOT NULL),
cap AS (SELECT frontier_cap FROM crawl_runs WHERE run_id = 6)
SELECT url, url_key,
       (cap.frontier_cap IS NULL OR row_number() OVER (ORDER BY url_key, url) <= cap.frontier_cap) AS admitted
FROM c CROSS JOIN cap
