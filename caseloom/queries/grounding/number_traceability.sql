-- The evidence behind each number in the current drafts of valid datasets.
-- uses: current_drafts, valid_datasets, narrative_numbers, packet_items, evidence_table
WITH held AS (
  SELECT dataset_id, section_name, evidence_id, provenance, unnest(numbers) AS number_text
  FROM packet_items p JOIN evidence_table USING (dataset_id, evidence_id)
  JOIN text_numbers ON body = p.display_value
)
SELECT draft_id, number_text, coalesce(evidence_id, 'untraced') AS evidence_id,
  dataset_id, section_name, provenance
FROM current_drafts SEMI JOIN valid_datasets USING (dataset_id)
JOIN narrative_numbers USING (draft_id)
LEFT JOIN held USING (dataset_id, section_name, number_text)
