-- The case table once all rows have arrived.
-- uses: case_table, rows_per_case
SELECT dataset_id, safetyreportid, row_order, seriousness, expedited, sex, age_bucket, country,
  received_date, n_rows
FROM case_table JOIN rows_per_case USING (dataset_id, safetyreportid)
