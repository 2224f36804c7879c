-- The sections that hold up valid reports, as of 2026-07-01.
-- uses: review_gate, valid_datasets, grounding_verdict
SELECT g.dataset_id, g.section_name, if(shown = 'missing', 'missing', status) AS blocker,
  passed AS grounding_passed, (DATE '2026-07-01' - generated_at::DATE)::INT AS days_waiting,
  count(*) OVER (PARTITION BY g.dataset_id) AS n_blockers
FROM review_gate g SEMI JOIN valid_datasets USING (dataset_id)
LEFT JOIN narratives USING (draft_id) LEFT JOIN grounding_verdict USING (draft_id)
WHERE shown = 'missing' OR status NOT IN ('approved', 'edited')
