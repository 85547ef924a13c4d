-- Failed fetches per host and reason, each fetch id once.
WITH f AS (
  SELECT DISTINCT fetch_id, host, status, error, fetched_at FROM fetch_results
  WHERE status IS NULL OR status <> 200 OR error IS NOT NULL
)
SELECT host, coalesce(error, 'status ' || CAST(status AS VARCHAR), 'no response') AS reason,
       count(*) AS n_failures, max(fetched_at) AS last_fetched_at
FROM f
GROUP BY 1, 2
