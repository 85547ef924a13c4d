-- Intervals between good fetches, and rates of change by page, host and all pages.
WITH good AS (
    SELECT DISTINCT fetch_id, url, fetched_at, sha256(body) AS h FROM fetch_results
    WHERE status = 200 AND error IS NULL AND body IS NOT NULL AND fetched_at <= TIMESTAMP '2026-07-01 00:00:00'
), steps AS (
    SELECT url, fetched_at, h <> lag(h) OVER w AS changed,
        (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 86400e6 AS days
    FROM good WINDOW w AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
), pages AS (
    SELECT url, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*@)?([^/?#:]*)', 2)) AS host, max(fetched_at) AS last_fetched,
        count(*) FILTER (changed) AS c, coalesce(sum(days), 0) AS t
    FROM steps GROUP BY url
), overall AS (
    SELECT CASE WHEN sum(c) > 0 AND sum(t) > 0 THEN sum(t) / sum(c) END AS g FROM pages
), hosts AS (
    SELECT host, (sum(t) + any_value(g)) / (sum(c) + 1) AS h FROM pages, overall GROUP BY host
), planned AS (
    SELECT url, last_fetched, (t + h) / (c + 1) AS days_per_change FROM pages JOIN hosts USING (host)
)
SELECT url, last_fetched, days_per_change,
    1 - exp(-(epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_fetched)) / 86400e6 / days_per_change) AS p_changed
FROM planned
