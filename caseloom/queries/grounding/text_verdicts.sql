-- The verdict on each checked text of a registered dataset and a known section.
-- uses: checked_texts, dataset_sections, text_numbers, packet_numbers, text_claims
WITH allowed AS (
  SELECT dataset_id, section_name, list(number_text) AS allowed FROM packet_numbers GROUP BY ALL
), broken AS (
  SELECT draft_id, dataset_id, section_name, count(*) AS n,
    string_agg(DISTINCT rule_name, ', ' ORDER BY rule_name) AS rules
  FROM text_claims GROUP BY ALL
)
SELECT t.draft_id, t.dataset_id, t.section_name, coalesce(len(numbers), 0) AS n_numbers,
  coalesce(array_to_string(list_sort(
    [x FOR x IN numbers IF NOT list_contains(coalesce(allowed, []), x)]), ', '), '') AS bad_numbers,
  coalesce(n, 0) AS n_claims, coalesce(rules, '') AS broken_rules,
  bad_numbers = '' AND n_claims = 0 AS passed
FROM checked_texts t SEMI JOIN dataset_sections USING (dataset_id, section_name)
LEFT JOIN text_numbers USING (body) LEFT JOIN allowed USING (dataset_id, section_name)
LEFT JOIN broken b ON b.draft_id IS NOT DISTINCT FROM t.draft_id
  AND b.dataset_id = t.dataset_id AND b.section_name = t.section_name
