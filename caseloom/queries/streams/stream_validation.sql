-- Each dataset's accepted and quarantined rows once all have arrived.
-- uses: invalid_cells
SELECT dataset_id, count(*) - count(bad_row) AS n_accepted, count(bad_row) AS n_quarantined,
  min(bad_row) AS first_bad_row, count(bad_row) = 0 AS is_valid
FROM line_listing
LEFT JOIN (SELECT DISTINCT row_order AS bad_row FROM invalid_cells) ON bad_row = row_order
GROUP BY dataset_id
