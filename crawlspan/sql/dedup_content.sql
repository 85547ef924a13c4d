-- Current pages grouped by body hash, each with the smallest URL sharing it.
WITH cur AS (
  SELECT url, body FROM fetch_results
  WHERE status = 200 AND error IS NULL AND body IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), k AS (
  SELECT url, sha256(body) AS content_key FROM cur
), g AS (
  SELECT content_key, min(url) AS canonical_url, count(*) AS copies FROM k GROUP BY content_key
)
SELECT k.url, k.content_key, g.canonical_url, k.url = g.canonical_url AS is_canonical, g.copies
FROM k JOIN g USING (content_key)
