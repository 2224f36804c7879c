-- What each section shows, and whether its report is ready.
-- uses: dataset_sections, current_drafts, apply_reviews
WITH joined AS (
  SELECT *, coalesce(status IN ('approved', 'edited'), false) AS is_final
  FROM dataset_sections LEFT JOIN current_drafts USING (dataset_id, section_name)
  LEFT JOIN apply_reviews USING (dataset_id, section_name)
)
SELECT dataset_id, section_name, draft_id, coalesce(status, 'pending') AS status,
  CASE WHEN draft_id IS NULL THEN 'missing' WHEN fixed_text IS NOT NULL THEN 'fixed'
    WHEN NOT is_final THEN 'draft' WHEN edited_text <> '' THEN 'edited' ELSE 'generated' END AS shown,
  CASE shown WHEN 'fixed' THEN fixed_text WHEN 'edited' THEN edited_text ELSE draft_text END AS body,
  bool_and(is_final AND draft_id IS NOT NULL) OVER (PARTITION BY dataset_id) AS report_ready
FROM joined
