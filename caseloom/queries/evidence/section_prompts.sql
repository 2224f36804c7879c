-- The two messages for each packet.
-- uses: dataset_sections, packet_items, echo_narratives
WITH periods AS (
  SELECT dataset_id, section_name,
    max(display_value) FILTER (evidence_id = 'case.period_start') AS period_start,
    max(display_value) FILTER (evidence_id = 'case.period_end') AS period_end
  FROM packet_items GROUP BY ALL
), slotted AS (
  SELECT dataset_id, section_name,
    (SELECT template_body FROM prompt_templates WHERE template_name = 'system') AS system_text,
    regexp_split_to_array(template_body, '\{\{[a-z_]+\}\}') AS fixed,
    regexp_extract_all(template_body, '\{\{([a-z_]+)\}\}', 1) AS slots,
    MAP {
      'section_title': title,
      'period_start': coalesce(period_start, 'not supplied'),
      'period_end': coalesce(period_end, 'not supplied'),
      'evidence_table': narrative,
      'case_ids': if(len(cited_case_ids) > 0, array_to_string(cited_case_ids, ', '), 'not supplied'),
      'limitations': coalesce(array_to_string(['- ' || x FOR x IN limitations], chr(10)), ''),
      'narration_rules': coalesce(array_to_string(['- ' || x FOR x IN narration_rules], chr(10)), '')
    } AS slot_values
  FROM dataset_sections JOIN echo_narratives USING (dataset_id, section_name)
  LEFT JOIN periods USING (dataset_id, section_name)
  LEFT JOIN prompt_templates ON template_name = section_name
), filled AS (
  SELECT *,
    array_to_string(list_transform(fixed, lambda x, i: concat(x, slot_values[slots[i]])), '') AS body
  FROM slotted
), judged AS (
  SELECT *, CASE WHEN fixed IS NULL OR system_text IS NULL THEN 'missing_template'
    WHEN NOT list_has_all(map_keys(slot_values), slots) THEN 'unknown_slot'
    WHEN regexp_matches(body, '\{\{[a-z_]+\}\}') THEN 'leftover_slot' END AS error
  FROM filled
)
SELECT dataset_id, section_name, if(error IS NULL, system_text, NULL) AS system_message,
  if(error IS NULL, body, NULL) AS user_message, error
FROM judged
