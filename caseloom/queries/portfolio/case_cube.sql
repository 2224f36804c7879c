-- Case counts with every subtotal.
-- uses: case_table
WITH labelled AS (
  SELECT coalesce(left(received_date::VARCHAR, 4), 'unknown') AS y, age_bucket AS a,
    coalesce(lower(sex), 'unknown') AS s, coalesce(country, 'unknown') AS c, seriousness, expedited
  FROM case_table
)
SELECT grouping(y, a, s, c)::INT AS summed_over, coalesce(y, 'all') AS received_year,
  coalesce(a, 'all') AS age_bucket, coalesce(s, 'all') AS sex, coalesce(c, 'all') AS country,
  count(*) AS n_cases, count(*) FILTER (seriousness = 'serious') AS n_serious,
  count(*) FILTER (expedited = 'yes') AS n_expedited
FROM labelled GROUP BY CUBE (y, a, s, c) HAVING n_cases > 0
