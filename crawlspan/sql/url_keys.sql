-- Each distinct fetched URL with the hex SHA-256 of its exact string.
SELECT DISTINCT url, sha256(url) AS url_key
FROM fetch_results
