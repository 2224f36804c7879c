-- The case index of each report, line by line.
-- uses: case_listing
SELECT dataset_id, case_no + 2 AS line_no,
  '| ' || concat_ws(' | ', safetyreportid, received_date, seriousness, expedited, sex, age_bucket,
    country, reactions) || ' |' AS line
FROM case_listing SEMI JOIN datasets USING (dataset_id)
UNION ALL
SELECT dataset_id, 1, '| safetyreportid | received_date | seriousness | expedited | sex | '
  || 'age_group | country | reactions |'
FROM datasets
UNION ALL
SELECT dataset_id, 2, '|' || repeat(' --- |', 8) FROM datasets
