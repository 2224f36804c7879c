-- The extreme months of each trend.
-- uses: monthly_trend
WITH months AS (
  SELECT *, year_month > min(year_month) OVER (PARTITION BY dataset_id) AS later FROM monthly_trend
)
SELECT dataset_id,
  first(year_month ORDER BY n_cases, year_month) AS lowest_month, min(n_cases) AS lowest_cases,
  first(year_month ORDER BY n_cases DESC, year_month) AS highest_month, max(n_cases) AS highest_cases,
  first(year_month ORDER BY delta DESC, year_month) FILTER (later AND delta > 0) AS rise_month,
  max(delta) FILTER (later AND delta > 0) AS rise,
  first(year_month ORDER BY delta, year_month) FILTER (later AND delta < 0) AS fall_month,
  min(delta) FILTER (later AND delta < 0) AS fall
FROM months GROUP BY dataset_id
