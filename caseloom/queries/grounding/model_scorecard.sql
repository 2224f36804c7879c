-- Verdicts and review decisions per model and section.
-- uses: grounding_verdict, draft_decisions
SELECT coalesce(model_name, 'unknown') AS model_name, section_name, count(*) AS n_drafts,
  count(*) FILTER (coalesce(draft_text, '') = '') AS n_blank,
  count(*) FILTER (passed) AS n_passed,
  count(*) FILTER (bad_numbers <> '') AS n_bad_numbers,
  count(*) FILTER (n_claims > 0) AS n_with_claims,
  n_passed / n_drafts AS pass_rate,
  count(*) FILTER (decision = 'approve') AS n_approved,
  count(*) FILTER (decision IN ('flag', 'edit')) AS n_sent_back
FROM grounding_verdict JOIN narratives USING (draft_id, section_name)
LEFT JOIN draft_decisions USING (draft_id) GROUP BY 1, 2
