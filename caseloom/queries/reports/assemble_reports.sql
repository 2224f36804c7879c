-- Each whole report, line by line.
-- uses: report_manifest, case_totals, review_gate, report_tables, case_index_lines
-- uses: traceability_appendix
WITH parts(dataset_id, block_no, part, place, body) AS (
  SELECT dataset_id, 0, 0, 0, concat_ws(chr(10),
    '# Periodic Report - ' || product_name,
    '- **Reporting period:** ' || coalesce(period_start::VARCHAR, 'unknown')
      || ' to ' || coalesce(period_end::VARCHAR, 'unknown'),
    '- **Product:** ' || product_name,
    '- **Report type:** ' || report_type,
    '- **Application number:** ' || coalesce(application_number, 'not supplied'),
    '- **Dataset SHA-256:** ' || source_sha256)
  FROM datasets JOIN case_totals USING (dataset_id)
  UNION ALL
  SELECT dataset_id, section_order, 0, 0, concat_ws(chr(10), '## ' || title,
    if(shown = 'draft', '> Review required: ' || status, NULL), body,
    if(shown = 'edited', '> Edited by reviewer', NULL))
  FROM review_gate JOIN report_sections USING (section_name)
  UNION ALL
  SELECT dataset_id, section_order, table_no, line_no, line
  FROM report_tables JOIN report_sections USING (section_name)
  UNION ALL SELECT dataset_id, 7, 0, 0, '## Case Index' FROM datasets
  UNION ALL SELECT dataset_id, 7, 1, line_no, line FROM case_index_lines
  UNION ALL
  SELECT dataset_id, 7, 2, 0, 'Note: ' || array_to_string(limitations, '; ')
  FROM datasets WHERE len(limitations) > 0
  UNION ALL SELECT dataset_id, 8, 0, 0, '## Appendix - Traceability' FROM datasets
  UNION ALL SELECT dataset_id, 8, 1, line_no, line FROM traceability_appendix
), cut AS (
  SELECT *, unnest(string_split(body, chr(10))) AS line,
    generate_subscripts(string_split(body, chr(10)), 1) AS piece
  FROM parts SEMI JOIN report_manifest USING (dataset_id)
)
SELECT dataset_id,
  row_number() OVER (PARTITION BY dataset_id ORDER BY block_no, part, place, piece) AS line_no,
  block_no, line
FROM cut WHERE line <> ''
