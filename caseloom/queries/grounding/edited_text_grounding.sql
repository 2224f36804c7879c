-- The verdict on each published edit.
-- uses: text_verdicts
SELECT dataset_id, section_name, passed, bad_numbers, n_claims, broken_rules
FROM text_verdicts WHERE draft_id IS NULL
