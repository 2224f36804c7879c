-- Each packet's evidence as a Markdown table.
-- uses: dataset_sections, packet_items
SELECT dataset_id, section_name,
  concat_ws(chr(10), '| evidence_id | value | kind |', '| --- | --- | --- |',
    string_agg('| ' || evidence_id || ' | ' || display_value || ' | ' || kind || ' |', chr(10)
      ORDER BY place)) AS narrative,
  'echo' AS model_name
FROM dataset_sections LEFT JOIN packet_items USING (dataset_id, section_name)
GROUP BY dataset_id, section_name
