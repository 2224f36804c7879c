-- The review commands that take effect, each once.
SELECT DISTINCT * FROM review_events
WHERE (section_name = 'analysis' OR section_name IN (SELECT section_name FROM report_sections))
  AND (review_action IN ('approve', 'flag') OR review_action = 'edit' AND edited_text <> '')
