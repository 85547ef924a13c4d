-- Per host of a captured URL: URLs, those the robots rules disallow, and whether it has rules.
WITH u AS (
  SELECT DISTINCT url,
         lower(regexp_replace(regexp_replace(
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host,
         coalesce(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), ''), '/') AS path
  FROM fetch_results
), best AS (
  SELECT u.url, r.allow
  FROM u JOIN robots_rules r
    ON lower(r.host) = u.host AND starts_with(u.path, r.prefix) AND r.allow IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY u.url ORDER BY length(r.prefix) DESC, r.allow DESC) = 1
)
SELECT u.host, count(*) AS n_urls,
       count(*) FILTER (WHERE NOT coalesce(best.allow, true)) AS n_disallowed,
       u.host IN (SELECT lower(host) FROM robots_rules) AS has_rules
FROM u LEFT JOIN best USING (url)
GROUP BY u.host
