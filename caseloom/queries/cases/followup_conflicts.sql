-- Attributes on which a later row differs from the case's first row.
WITH cells AS (
  SELECT dataset_id, safetyreportid, row_order, column_name, cell,
    first_value(cell) OVER (
      PARTITION BY dataset_id, safetyreportid, column_name ORDER BY row_order) AS kept_value
  FROM line_listing UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    serious, fulfillexpeditecriteria, patient_patientsex, patient_patientonsetage,
    occurcountry, primarysource_qualification))
  WHERE safetyreportid IS NOT NULL
)
SELECT dataset_id, safetyreportid, column_name, kept_value,
  arg_max(cell, row_order) AS latest_value,
  count(*) FILTER (cell IS DISTINCT FROM kept_value) AS n_differing
FROM cells WHERE cell IS NOT NULL GROUP BY ALL HAVING n_differing > 0
