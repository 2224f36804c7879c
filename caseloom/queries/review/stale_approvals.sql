-- Generated texts that are newer than their section's last command.
-- uses: review_gate, accepted_commands, current_drafts, usable_drafts
WITH last_command AS (
  SELECT dataset_id, section_name, event_id, acted_at FROM accepted_commands
  QUALIFY row_number() OVER (PARTITION BY dataset_id, section_name ORDER BY event_id DESC) = 1
), reviewed AS (
  SELECT event_id, draft_id AS reviewed_draft_id, draft_text AS reviewed_text
  FROM last_command JOIN usable_drafts USING (dataset_id, section_name)
  WHERE generated_at <= acted_at
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY generated_at DESC, draft_id DESC) = 1
)
SELECT dataset_id, section_name, event_id, draft_id AS current_draft_id, reviewed_draft_id,
  reviewed_text IS DISTINCT FROM draft_text AS text_changed
FROM review_gate JOIN current_drafts USING (dataset_id, section_name, draft_id)
JOIN last_command USING (dataset_id, section_name) LEFT JOIN reviewed USING (event_id)
WHERE shown = 'generated' AND acted_at < generated_at
