-- Robots decision per captured URL: longest matching prefix decides, allow wins ties.
WITH u AS (
  SELECT DISTINCT url,
         lower(regexp_replace(regexp_replace(
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host,
         coalesce(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), ''), '/') AS path
  FROM fetch_results
), best AS (
  SELECT u.url, r.prefix, r.allow
  FROM u JOIN robots_rules r
    ON lower(r.host) = u.host AND starts_with(u.path, r.prefix) AND r.allow IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY u.url ORDER BY length(r.prefix) DESC, r.allow DESC) = 1
)
SELECT u.url, coalesce(best.allow, true) AS allowed, best.prefix AS rule_prefix
FROM u LEFT JOIN best USING (url)
