-- One row per term, with the outcome at the same position.
-- uses: trimmed_rows, normalize_rows
SELECT row_order, term_no::INT AS term_no, raw.dataset_id, safetyreportid,
  terms[term_no] AS term, coalesce(outcomes[term_no], 'unknown') AS outcome,
  CASE trimmed_serious WHEN 'serious' THEN 'serious' WHEN 'not serious' THEN 'not_serious'
    ELSE 'unknown' END AS seriousness,
  CASE WHEN trimmed_expedited IN ('yes', 'no') THEN trimmed_expedited ELSE 'unknown' END AS expedited,
  coalesce(country, 'unknown') AS country, received_date
FROM (SELECT *, generate_subscripts(terms, 1) AS term_no FROM trimmed_rows) raw
JOIN normalize_rows USING (row_order)
