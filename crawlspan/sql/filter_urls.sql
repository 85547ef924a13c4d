-- Distinct discovered URLs inside run 2's literal include and exclude patterns.
SELECT DISTINCT l.url
FROM link_feed l CROSS JOIN (SELECT include_pattern, exclude_pattern FROM crawl_runs WHERE run_id = 2) r
WHERE l.url IS NOT NULL
  AND (r.include_pattern IS NULL OR contains(l.url, r.include_pattern))
  AND (r.exclude_pattern IS NULL OR NOT contains(l.url, r.exclude_pattern))
