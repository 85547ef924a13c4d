-- Good pages: status exactly 200 and no error; exact repeats once.
SELECT DISTINCT fetch_id, run_id, url, host, depth, status, content_type, body, error, fetched_at
FROM fetch_results
WHERE status = 200 AND error IS NULL
