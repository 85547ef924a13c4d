-- Each URL's latest fetch at or before 2026-05-01 00:00 UTC, with a hash of its body.
SELECT url, fetch_id, run_id, status, fetched_at,
       CASE WHEN body IS NULL THEN NULL ELSE sha256(body) END AS body_sha256
FROM (SELECT DISTINCT * FROM fetch_results WHERE fetched_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
