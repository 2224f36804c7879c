-- The alerts once all rows have arrived.
-- uses: normalize_rows
SELECT dataset_id, safetyreportid, min(row_order) AS row_order, min(received_date) AS clock_start,
  min(received_date) + 15 AS due_date
FROM line_listing JOIN normalize_rows USING (dataset_id, row_order)
WHERE safetyreportid IS NOT NULL AND serious = 'serious' AND fulfillexpeditecriteria = 'yes'
GROUP BY dataset_id, safetyreportid
