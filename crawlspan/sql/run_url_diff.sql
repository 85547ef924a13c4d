-- URLs fetched in run 5 or run 6, their latest status in each, and the change.
WITH l AS (
  SELECT run_id, url, status FROM fetch_results WHERE run_id IN (5, 6)
  QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
a AS (SELECT url, status FROM l WHERE run_id = 5),
b AS (SELECT url, status FROM l WHERE run_id = 6)
SELECT coalesce(a.url, b.url) AS url, a.status AS status_a, b.status AS status_b,
       CASE WHEN a.url IS NULL THEN 'added'
            WHEN b.url IS NULL THEN 'removed'
            WHEN a.status IS DISTINCT FROM b.status THEN 'changed'
            ELSE 'same' END AS change
FROM a FULL OUTER JOIN b ON a.url = b.url
