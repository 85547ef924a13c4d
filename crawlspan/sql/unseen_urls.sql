-- Distinct discovered URLs whose key is not in the seen set.
SELECT DISTINCT l.url, sha256(l.url) AS url_key
FROM link_feed l
WHERE l.url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM seen_urls s WHERE s.url_key = sha256(l.url))
