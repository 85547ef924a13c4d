-- Gap-free position from 0 of every distinct archived key, in key order.
SELECT url_key, CAST(row_number() OVER (ORDER BY url_key) - 1 AS BIGINT) AS ordinal
FROM (SELECT DISTINCT url_key FROM page_archive)
