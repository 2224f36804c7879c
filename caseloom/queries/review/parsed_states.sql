-- Each saved state's entries, with whether the whole state is readable.
WITH parsed AS (
  SELECT dataset_id, CASE WHEN json_valid(state_json) THEN state_json::JSON END AS state
  FROM review_files
), entries AS (
  SELECT dataset_id, e.key AS section_name, arg_max(e.value, e.id) AS entry
  FROM parsed, json_each(state -> '$.reviews') e GROUP BY ALL
)
SELECT dataset_id, section_name, entry,
  bool_and(coalesce(
    json_type(state) = 'OBJECT' AND coalesce(json_type(state, '$.reviews'), 'OBJECT') = 'OBJECT'
    AND (section_name IS NULL
      OR json_type(entry, '$.section') = 'VARCHAR'
      AND coalesce(json_type(entry, '$.reviewer_notes'), 'VARCHAR') = 'VARCHAR'
      AND coalesce(json_type(entry, '$.edited_text'), 'NULL') IN ('VARCHAR', 'NULL')
      AND (json_type(entry, '$.status') IS NULL OR (entry ->> '$.status')
        IN ('pending', 'approved', 'flagged', 'edited', 'analysis_approved'))),
    false)) OVER (PARTITION BY dataset_id) AS is_readable
FROM parsed LEFT JOIN entries USING (dataset_id)
