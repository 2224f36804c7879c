-- Cells that block their dataset: null ids, malformed dates and values outside a column's list.
-- uses: trimmed_rows
WITH cells AS (
  SELECT row_order, dataset_id, column_name, cell_value
  FROM line_listing UNPIVOT (cell_value FOR column_name IN (
    serious, fulfillexpeditecriteria, patient_patientsex, primarysource_qualification,
    seriousnessdeath, seriousnesslifethreatening, seriousnesshospitalization,
    seriousnessdisabling, seriousnesscongenitalanomali, seriousnessother))
)
SELECT row_order, column_name, dataset_id, 'domain' AS check_name, cell_value
FROM cells
WHERE NOT list_contains(
  CASE column_name
    WHEN 'serious' THEN ['serious', 'not serious']
    WHEN 'patient_patientsex' THEN ['female', 'male']
    WHEN 'primarysource_qualification' THEN
      ['physician', 'pharmacist', 'other health professional', 'consumer or non-health professional']
    ELSE ['yes', 'no']
  END, cell_value)
UNION ALL
SELECT row_order, 'safetyreportid', dataset_id, 'null_id', NULL
FROM line_listing WHERE safetyreportid IS NULL
UNION ALL
SELECT row_order, 'receivedate', dataset_id, 'date_format', receivedate
FROM trimmed_rows
WHERE receivedate IS NOT NULL
  AND NOT coalesce(trunc(date_number) BETWEEN 10000000 AND 99999999, false)
