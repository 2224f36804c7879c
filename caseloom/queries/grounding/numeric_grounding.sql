-- The numbers of each draft that its packet lacks.
-- uses: text_verdicts
SELECT draft_id, n_numbers, bad_numbers AS offenders, bad_numbers = '' AS passed
FROM text_verdicts WHERE draft_id IS NOT NULL
