-- How many of each evidence value's numbers the current draft quotes.
-- uses: current_drafts, packet_items, text_numbers
SELECT draft_id, evidence_id, len(held.numbers) AS n_numbers,
  len(list_intersect(held.numbers, stated.numbers)) AS n_quoted,
  CASE WHEN n_numbers = 0 THEN 'no_numbers' WHEN n_quoted = n_numbers THEN 'full'
    WHEN n_quoted = 0 THEN 'none' ELSE 'partial' END AS coverage
FROM current_drafts JOIN packet_items USING (dataset_id, section_name)
JOIN text_numbers held ON held.body = display_value
JOIN text_numbers stated ON stated.body = draft_text
