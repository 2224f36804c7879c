-- The latest usable draft of each section.
-- uses: usable_drafts
SELECT * FROM usable_drafts
QUALIFY row_number() OVER (
  PARTITION BY dataset_id, section_name ORDER BY generated_at DESC, draft_id DESC) = 1
