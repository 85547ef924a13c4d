-- Per host, distinct discovered URLs in key order, one slot every 800 ms.
WITH c AS (
  SELECT DISTINCT url,
         lower(regexp_replace(regexp_replace(
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host
  FROM link_feed WHERE url IS NOT NULL
), s AS (
  SELECT url, host, CAST(row_number() OVER (PARTITION BY host ORDER BY sha256(url), url) - 1 AS BIGINT) AS slot
  FROM c
)
SELECT url, host, slot, slot * 800 AS offset_ms FROM s
