-- Similar patients, received within a week, who share half of their terms; by brute force.
-- uses: case_table, normalize_rows, reaction_table
WITH held AS (
  SELECT dataset_id, safetyreportid, list(DISTINCT lower(term)) AS terms
  FROM reaction_table GROUP BY ALL
), compared AS (
  SELECT c.*, terms, age_years
  FROM case_table c JOIN held USING (dataset_id, safetyreportid) JOIN normalize_rows USING (row_order)
)
SELECT dataset_id, a.safetyreportid AS case_a, b.safetyreportid AS case_b,
  abs(a.received_date - b.received_date)::INT AS days_apart,
  len(list_intersect(a.terms, b.terms))::INT AS n_shared,
  list_unique(a.terms || b.terms)::INT AS n_terms
FROM compared a JOIN compared b USING (dataset_id, sex, country, age_years)
WHERE case_a < case_b AND days_apart <= 7 AND 2 * n_shared >= n_terms
