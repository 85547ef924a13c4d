-- Every fetch row with the first failing check, or NULL when all pass.
WITH r AS (
  SELECT *,
         row_number() OVER (PARTITION BY fetch_id, run_id, url, host, depth, status, content_type,
                                         body, error, fetched_at) AS copy_no,
         lower(regexp_replace(regexp_replace(
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS url_host
  FROM fetch_results
)
SELECT fetch_id,
       CASE
         WHEN copy_no > 1 THEN 'repeat'
         WHEN url IS NULL OR url = '' THEN 'no url'
         WHEN status IS NOT NULL AND (status < 100 OR status > 599) THEN 'bad status'
         WHEN status IS NULL AND error IS NULL THEN 'no outcome'
         WHEN status IS NOT NULL AND error IS NOT NULL THEN 'both'
         WHEN lower(host) IS DISTINCT FROM url_host THEN 'host mismatch'
         WHEN depth < 0 THEN 'negative depth'
       END AS problem
FROM r
