-- The new seen set: old keys (added false) and the keys of all discovered URLs.
WITH k AS (
  SELECT url_key, false AS added FROM seen_urls
  UNION ALL
  SELECT sha256(url), true FROM link_feed WHERE url IS NOT NULL
)
SELECT url_key, bool_and(added) AS added FROM k GROUP BY url_key
