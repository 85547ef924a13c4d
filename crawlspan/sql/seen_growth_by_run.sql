-- Keys first added by each run, and the running total.
WITH owner AS (
  SELECT url_key, min(run_id) AS run_id FROM seen_urls WHERE run_id IS NOT NULL GROUP BY url_key
), per_run AS (
  SELECT run_id, count(*) AS n_new FROM owner GROUP BY run_id
)
SELECT run_id, n_new, CAST(sum(n_new) OVER (ORDER BY run_id) AS BIGINT) AS n_total FROM per_run
