-- The latest fetch of every URL, whatever its outcome.
SELECT url, sha256(url) AS url_key, fetch_id, run_id, status, error, fetched_at,
       CAST(octet_length(body) AS BIGINT) AS body_bytes
FROM fetch_results
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
