-- Ranked case counts per demographic dimension.
-- uses: case_table
WITH labelled AS (
  SELECT dataset_id,
    unnest(['age_group', 'sex', 'country', 'reporter_qualification']) AS dimension,
    unnest([age_bucket, lower(sex), country, qualification]) AS reported
  FROM case_table
), counted AS (
  SELECT dataset_id, dimension, coalesce(reported, 'unknown') AS label, count(*) AS n_cases
  FROM labelled GROUP BY ALL
)
SELECT *,
  row_number() OVER (PARTITION BY dataset_id, dimension ORDER BY n_cases DESC, label)::INT AS rank_no
FROM counted
