-- Each distinct seed answered from its latest capture; a miss is an error row.
WITH f AS (SELECT DISTINCT url FROM start_urls WHERE url IS NOT NULL),
cap AS (
  SELECT url, status, body, error FROM fetch_results
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT f.url, cap.status, cap.body,
       CASE WHEN cap.url IS NULL THEN 'not captured' ELSE cap.error END AS error
FROM f LEFT JOIN cap ON f.url = cap.url
