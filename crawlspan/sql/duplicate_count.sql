-- Link occurrences, distinct new URLs, and the occurrences skipped as duplicates.
WITH occ AS (SELECT url FROM link_feed WHERE url IS NOT NULL),
new AS (
  SELECT count(DISTINCT url) AS n_new FROM occ
  WHERE NOT EXISTS (SELECT 1 FROM seen_urls s WHERE s.url_key = sha256(occ.url))
)
SELECT (SELECT count(*) FROM occ) AS n_links, n_new, (SELECT count(*) FROM occ) - n_new AS n_duplicates
FROM new
