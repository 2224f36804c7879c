-- The saved entries after all commands.
-- uses: parsed_states, review_state_io, review_state
SELECT dataset_id, section_name, coalesce(logged.status, saved.status) AS status,
  coalesce(nullif(logged.reviewer_notes, ''), saved.reviewer_notes, '') AS reviewer_notes,
  coalesce(logged.edited_text, saved.edited_text) AS edited_text
FROM review_state_io saved FULL JOIN review_state logged USING (dataset_id, section_name)
WHERE dataset_id NOT IN (SELECT dataset_id FROM parsed_states WHERE NOT is_readable)
