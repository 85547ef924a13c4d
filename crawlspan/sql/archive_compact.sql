-- The latest archive entry of every key.
SELECT url_key, url, body, codec, run_id, stored_at
FROM page_archive
QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY run_id DESC, stored_at DESC) = 1
