-- Cases per month, and the change from the previous month with cases.
-- uses: case_table
SELECT dataset_id, left(received_date::VARCHAR, 7) AS year_month, count(*) AS n_cases,
  count(*) - lag(count(*), 1, 0) OVER (PARTITION BY dataset_id ORDER BY year_month) AS delta
FROM case_table WHERE received_date IS NOT NULL GROUP BY dataset_id, year_month
