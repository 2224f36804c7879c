-- The entry that each section's commands lead to.
-- uses: accepted_commands
SELECT dataset_id, section_name,
  CASE arg_max(review_action, event_id)
    WHEN 'approve' THEN 'approved' WHEN 'flag' THEN 'flagged' ELSE 'edited' END AS status,
  coalesce(arg_max(
    CASE WHEN note <> '' THEN note WHEN review_action = 'flag' THEN 'flagged during review' END,
    event_id), '') AS reviewer_notes,
  arg_max(edited_text, event_id) FILTER (review_action = 'edit') AS edited_text,
  count(*) AS n_commands
FROM accepted_commands GROUP BY ALL
