-- The lineage record of each valid, fully drafted report.
-- uses: valid_datasets, current_drafts
SELECT dataset_id, source_sha256 AS dataset_sha256, '1.0.0' AS analysis_version,
  arg_min(coalesce(model_name, 'unknown'), section_order) AS model_name,
  (SELECT left(sha256(string_agg(template_name || template_body, '' ORDER BY template_name)), 12)
   FROM prompt_templates) AS prompt_version,
  '2026-07-01T00:00:00+00:00' AS generated_at,
  string_agg(concat(section_name, '=', array_to_string(required_evidence, ',')), '; '
    ORDER BY section_order) AS section_evidence
FROM valid_datasets JOIN current_drafts USING (dataset_id) JOIN report_sections USING (section_name)
GROUP BY dataset_id, source_sha256 HAVING count(*) = (SELECT count(*) FROM report_sections)
