-- Each product's cases per calendar month, with running sums.
-- uses: normalize_rows
WITH first_rows AS (
  SELECT product_name, min(row_order) AS row_order
  FROM line_listing JOIN datasets USING (dataset_id)
  WHERE safetyreportid IS NOT NULL GROUP BY product_name, safetyreportid
), observed AS (
  SELECT product_name, date_trunc('month', received_date)::TIMESTAMP AS month_start, count(*) AS n
  FROM first_rows JOIN normalize_rows USING (row_order) WHERE received_date IS NOT NULL GROUP BY ALL
), calendar AS (
  SELECT product_name,
    unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
  FROM observed GROUP BY product_name
)
SELECT product_name, left(month_start::VARCHAR, 7) AS year_month, coalesce(n, 0) AS n_cases,
  n_cases - lag(n_cases, 1, 0) OVER months AS delta,
  (sum(n_cases) OVER (months ROWS 11 PRECEDING))::BIGINT AS last_12_months,
  (sum(n_cases) OVER months)::BIGINT AS cumulative_cases
FROM calendar LEFT JOIN observed USING (product_name, month_start)
WINDOW months AS (PARTITION BY product_name ORDER BY month_start)
