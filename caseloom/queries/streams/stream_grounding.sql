-- Each section's tally and latest verdict once all drafts have arrived.
-- uses: grounding_verdict, usable_drafts
SELECT dataset_id, section_name, count(*) OVER drafts AS n_drafts,
  count(*) FILTER (NOT passed) OVER drafts AS n_failed, draft_id, passed, bad_numbers, broken_rules
FROM grounding_verdict JOIN usable_drafts USING (draft_id, dataset_id, section_name)
WINDOW drafts AS (PARTITION BY dataset_id, section_name)
QUALIFY row_number() OVER (drafts ORDER BY generated_at DESC, draft_id DESC) = 1
