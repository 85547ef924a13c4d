-- The 100 smallest keys' latest archive entries.
SELECT url_key, url, codec, run_id, stored_at
FROM page_archive
QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY run_id DESC, stored_at DESC) = 1
ORDER BY url_key
LIMIT 100
