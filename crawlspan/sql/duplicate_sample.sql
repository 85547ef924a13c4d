-- Skipped duplicates in arrival order: the first 100 and every 5000th.
WITH occ AS (
  SELECT url, link_id,
         row_number() OVER (ORDER BY batch_no, link_id, found_at, src_url, url) AS seq
  FROM link_feed WHERE url IS NOT NULL
), flagged AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS occ_no,
         EXISTS (SELECT 1 FROM seen_urls s WHERE s.url_key = sha256(occ.url)) AS seen
  FROM occ
), dups AS (
  SELECT url, link_id, row_number() OVER (ORDER BY seq) AS n FROM flagged WHERE seen OR occ_no > 1
)
SELECT n, url, link_id FROM dups WHERE n <= 100 OR n % 5000 = 0
