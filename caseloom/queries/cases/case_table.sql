-- Each case's first row, normalized.
-- uses: normalize_rows, rows_per_case
SELECT raw.dataset_id, safetyreportid, row_order, seriousness, expedited,
  patient_patientsex AS sex, age_bucket, country, country_source,
  primarysource_qualification AS qualification, received_date
FROM line_listing raw JOIN normalize_rows USING (row_order)
WHERE row_order IN (SELECT first_row_order FROM rows_per_case)
