-- What normalization padded, dropped or defaulted.
-- uses: trimmed_rows, case_table
SELECT raw.dataset_id, count(*) AS raw_rows, sum(len(terms))::BIGINT AS reaction_tokens,
  count(*) FILTER (len(terms) <> len(outcomes)) AS misaligned_rows,
  sum(greatest(len(terms) - len(outcomes), 0))::BIGINT AS padded_outcomes,
  sum(greatest(len(outcomes) - len(terms), 0))::BIGINT AS dropped_outcomes,
  count(*) FILTER (occurcountry IS NULL) AS rows_without_occurcountry,
  count(c.safetyreportid) AS unique_cases,
  count(c.safetyreportid) FILTER (occurcountry IS NULL) AS country_fallback_cases,
  count(c.safetyreportid) FILTER (c.country IS NULL) AS unknown_country_cases,
  count(c.safetyreportid) FILTER (c.age_bucket = 'unknown') AS unknown_age_cases
FROM trimmed_rows raw LEFT JOIN case_table c USING (row_order) GROUP BY ALL
