-- The verdict on each draft.
-- uses: text_verdicts
SELECT draft_id, dataset_id, section_name, passed, bad_numbers, n_claims, broken_rules
FROM text_verdicts WHERE draft_id IS NOT NULL
