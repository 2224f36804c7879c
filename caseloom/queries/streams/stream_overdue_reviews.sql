-- The drafts without a command within 72 hours, once everything has arrived.
-- uses: usable_drafts, accepted_commands
SELECT draft_id, dataset_id, section_name, (generated_at + INTERVAL 72 HOUR)::DATE AS due_date
FROM usable_drafts d
WHERE NOT EXISTS (
  SELECT 1 FROM accepted_commands c
  WHERE c.dataset_id = d.dataset_id AND c.section_name = d.section_name
    AND acted_at BETWEEN generated_at AND generated_at + INTERVAL 72 HOUR)
