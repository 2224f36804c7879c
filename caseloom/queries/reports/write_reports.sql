-- Each dataset's publishing status, and the size of its report.
-- uses: review_gate, valid_datasets, parsed_states, assemble_reports
WITH statuses AS (
  SELECT dataset_id,
    CASE WHEN dataset_id NOT IN (SELECT dataset_id FROM valid_datasets) THEN 'invalid'
      WHEN bool_or(shown = 'missing') THEN 'missing_narrative'
      WHEN dataset_id IN (SELECT dataset_id FROM parsed_states WHERE NOT is_readable)
        THEN 'bad_review_state'
      WHEN bool_and(report_ready) THEN 'written' ELSE 'blocked' END AS status
  FROM review_gate GROUP BY dataset_id
), sizes AS (
  SELECT dataset_id, 'written' AS status, count(*) AS n_lines, sum(strlen(line))::BIGINT AS n_bytes,
    min(line_no) FILTER (line = '## Case Index') AS case_index_line
  FROM assemble_reports GROUP BY dataset_id
)
SELECT * FROM statuses LEFT JOIN sizes USING (dataset_id, status)
