-- Each packet as plain text.
-- uses: dataset_sections, packet_items
SELECT dataset_id, section_name, count(evidence_id)::INT AS n_evidence,
  coalesce(string_agg(evidence_id || '=' || display_value, chr(10) ORDER BY place), '') AS evidence,
  coalesce(array_to_string(any_value(limitations), chr(10)), '') AS limitations,
  coalesce(array_to_string(any_value(narration_rules), chr(10)), '') AS narration_rules,
  coalesce(array_to_string(any_value(cited_case_ids), ', '), '') AS case_ids
FROM dataset_sections LEFT JOIN packet_items USING (dataset_id, section_name)
GROUP BY dataset_id, section_name
