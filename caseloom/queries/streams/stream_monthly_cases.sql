-- The monthly counts once all rows have arrived.
-- uses: case_table
SELECT dataset_id, left(received_date::VARCHAR, 7) AS year_month, count(*) AS n_cases,
  count(*) FILTER (seriousness = 'serious') AS n_serious,
  count(*) FILTER (expedited = 'yes') AS n_expedited
FROM case_table WHERE received_date IS NOT NULL GROUP BY ALL
