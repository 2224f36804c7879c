-- Errors and warnings per dataset, check and column.
-- uses: invalid_cells
SELECT dataset_id, check_name, column_name, 'error' AS severity, count(*) AS n_rows,
  CASE WHEN check_name = 'domain' THEN string_agg(DISTINCT cell_value, '|' ORDER BY cell_value) END
    AS bad_values
FROM invalid_cells GROUP BY dataset_id, check_name, column_name
UNION ALL
SELECT dataset_id, 'no_rows', '', 'error', 0, NULL
FROM datasets ANTI JOIN line_listing USING (dataset_id)
UNION ALL
SELECT dataset_id, 'missing_value', 'occurcountry', 'warning', count(*), NULL
FROM line_listing WHERE occurcountry IS NULL GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'missing_value', 'patient_patientonsetage', 'warning', count(*), NULL
FROM line_listing WHERE patient_patientonsetage IS NULL GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'token_mismatch', 'patient_reaction_reactionoutcome', 'warning', count(*), NULL
FROM line_listing
WHERE len(string_split(coalesce(patient_reaction_reactionmeddrapt, ''), ','))
   <> len(string_split(coalesce(patient_reaction_reactionoutcome, ''), ','))
GROUP BY dataset_id
