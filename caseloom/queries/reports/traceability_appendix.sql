-- The appendix of each report, line by line.
-- uses: report_manifest, current_drafts, grounding_verdict, evidence_table
WITH parts(dataset_id, part, place, line) AS (
  SELECT dataset_id, section_order, unnest([-2, -1, 0, 1000]), unnest([
    '### ' || section_name,
    '| evidence_id | value | kind | provenance |',
    '| --- | --- | --- | --- |',
    if(passed, 'grounding: passed', 'grounding: FAILED: '
      || concat_ws(', ', nullif(bad_numbers, ''), nullif(broken_rules, '')))])
  FROM grounding_verdict SEMI JOIN current_drafts USING (draft_id)
  JOIN report_sections USING (section_name)
  UNION ALL
  SELECT dataset_id, section_order, list_position(required_evidence, evidence_id),
    '| ' || concat_ws(' | ', evidence_id, display_value, kind, provenance) || ' |'
  FROM evidence_table JOIN report_sections ON list_contains(required_evidence, evidence_id)
  UNION ALL
  SELECT dataset_id, 1000, unnest(range(6)), unnest([
    '### Manifest', '- dataset_sha256: ' || dataset_sha256,
    '- analysis_version: ' || analysis_version, '- model: ' || model_name,
    '- prompt_version: ' || prompt_version, '- generated_at: ' || generated_at])
  FROM report_manifest
)
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY part, place) AS line_no, line
FROM parts SEMI JOIN report_manifest USING (dataset_id)
