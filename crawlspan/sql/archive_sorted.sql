-- Every archive row in key order, then run and store time.
SELECT url_key, url, body, codec, run_id, stored_at
FROM page_archive
ORDER BY url_key, run_id, stored_at
