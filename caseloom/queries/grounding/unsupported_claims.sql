-- The patterns that each draft breaks.
-- uses: text_claims
SELECT * EXCLUDE (dataset_id, section_name) FROM text_claims WHERE draft_id IS NOT NULL
