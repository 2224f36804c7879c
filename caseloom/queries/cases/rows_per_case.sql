-- The raw rows behind each case.
SELECT dataset_id, safetyreportid, count(*) AS n_rows,
  min(row_order) AS first_row_order, max(row_order) AS last_row_order
FROM line_listing WHERE safetyreportid IS NOT NULL GROUP BY ALL
