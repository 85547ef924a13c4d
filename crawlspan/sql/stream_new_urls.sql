-- Each distinct discovered URL with the least link id of the batch it first appears in.
WITH r AS (SELECT url, batch_no, link_id FROM link_feed WHERE url IS NOT NULL),
fb AS (SELECT url, min(batch_no) AS first_batch FROM r GROUP BY url)
SELECT r.url, sha256(r.url) AS url_key, min(r.link_id) AS first_link_id
FROM r JOIN fb ON r.url = fb.url AND r.batch_no = fb.first_batch
GROUP BY r.url
