-- The commands that are not accepted, each with the first reason that applies.
-- uses: accepted_commands
SELECT DISTINCT event_id, dataset_id, section_name, review_action,
  CASE WHEN section_order IS NULL AND section_name IS DISTINCT FROM 'analysis' THEN 'unknown_section'
    WHEN review_action = 'edit' THEN 'edit_without_text' ELSE 'unknown_action' END AS reason
FROM review_events ANTI JOIN accepted_commands USING (event_id)
LEFT JOIN report_sections USING (section_name)
