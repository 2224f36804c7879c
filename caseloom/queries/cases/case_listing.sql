-- The cases in source order, with their distinct terms in order of first appearance.
-- uses: case_table, reaction_table
WITH first_seen AS (
  SELECT * FROM reaction_table
  QUALIFY row_number() OVER (
    PARTITION BY dataset_id, safetyreportid, term ORDER BY row_order, term_no) = 1
), joined AS (
  SELECT dataset_id, safetyreportid, string_agg(term, '; ' ORDER BY row_order, term_no) AS terms
  FROM first_seen GROUP BY ALL
)
SELECT dataset_id, safetyreportid,
  row_number() OVER (PARTITION BY dataset_id ORDER BY row_order) AS case_no,
  coalesce(received_date::VARCHAR, 'unknown') AS received_date, seriousness, expedited,
  coalesce(sex, 'unknown') AS sex, age_bucket, coalesce(country, 'unknown') AS country,
  coalesce(terms, '') AS reactions
FROM case_table LEFT JOIN joined USING (dataset_id, safetyreportid)
