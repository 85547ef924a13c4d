-- Per stored host: fetches, good pages, failures, distinct URLs, body bytes and last fetch.
WITH d AS (SELECT DISTINCT * FROM fetch_results)
SELECT host,
       count(*) AS n_fetches,
       count(*) FILTER (WHERE status = 200 AND error IS NULL) AS n_ok,
       count(*) - count(*) FILTER (WHERE status = 200 AND error IS NULL) AS n_failed,
       count(DISTINCT url) AS n_urls,
       CAST(coalesce(sum(octet_length(body)), 0) AS BIGINT) AS body_bytes,
       max(fetched_at) AS last_fetched_at
FROM d
GROUP BY host
