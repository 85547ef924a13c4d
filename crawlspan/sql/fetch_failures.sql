-- Every fetch that is not a good page, with the error text or the status as reason.
SELECT DISTINCT fetch_id, url, run_id,
       coalesce(error, 'status ' || CAST(status AS VARCHAR), 'no response') AS reason
FROM fetch_results
WHERE status IS NULL OR status <> 200 OR error IS NOT NULL
