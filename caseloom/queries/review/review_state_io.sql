-- The entries of all readable states.
-- uses: parsed_states
SELECT dataset_id, section_name, coalesce(entry ->> '$.status', 'pending') AS status,
  coalesce(entry ->> '$.reviewer_notes', '') AS reviewer_notes,
  entry ->> '$.edited_text' AS edited_text
FROM parsed_states WHERE is_readable AND section_name IS NOT NULL
