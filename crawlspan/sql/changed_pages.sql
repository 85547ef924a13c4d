-- Consecutive good fetches of a URL whose bodies differ.
WITH g AS (
  SELECT DISTINCT fetch_id, url, run_id, fetched_at, body
  FROM fetch_results
  WHERE status = 200 AND error IS NULL AND body IS NOT NULL
), w AS (
  SELECT *, lag(fetch_id) OVER o AS prev_fetch_id, lag(run_id) OVER o AS prev_run_id, lag(body) OVER o AS prev_body
  FROM g
  WINDOW o AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT url, prev_fetch_id, fetch_id, prev_run_id, run_id,
       CAST(octet_length(body) - octet_length(prev_body) AS BIGINT) AS size_delta
FROM w
WHERE prev_fetch_id IS NOT NULL AND body <> prev_body
