-- Headline figures per dataset.
-- uses: case_table
SELECT dataset_id, count(safetyreportid) AS total_cases,
  count(*) FILTER (seriousness = 'serious') AS serious_cases,
  count(*) FILTER (seriousness = 'not_serious') AS not_serious_cases,
  count(*) FILTER (expedited = 'yes') AS expedited_cases,
  printf('%.1f', 100e0 * serious_cases / greatest(total_cases, 1))::DOUBLE AS serious_pct,
  min(received_date) AS period_start, max(received_date) AS period_end
FROM (SELECT DISTINCT dataset_id FROM line_listing) LEFT JOIN case_table USING (dataset_id)
GROUP BY dataset_id
