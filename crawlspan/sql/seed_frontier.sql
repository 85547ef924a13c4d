-- Distinct seeds verbatim at depth 0, flagged valid when absolute http(s) with a host, no space or control character and no bad escape before the query.
SELECT DISTINCT url, sha256(url) AS url_key, 0 AS depth,
       (NOT contains(url, ' ')
        AND NOT regexp_matches(url, '\p{Cc}')
        AND NOT contains(regexp_replace(regexp_replace(url, '^([^?#]*)\?[^#]*', '\1'), '%[0-9A-Fa-f]{2}', '', 'g'), '%')
        AND regexp_matches(url, '^[hH][tT][tT][pP][sS]?://')
        AND regexp_replace(regexp_replace(
              regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '') <> '')
         AS valid
FROM start_urls
WHERE url IS NOT NULL
