-- Sets of two to four terms that enough cases hold in full.
-- uses: case_table, reaction_table
WITH RECURSIVE held AS (
  SELECT DISTINCT dataset_id, safetyreportid, term FROM reaction_table WHERE safetyreportid IS NOT NULL
), grown AS (
  SELECT dataset_id, safetyreportid, [term] AS items, 0::BIGINT AS n_cases FROM held
  UNION ALL
  SELECT dataset_id, safetyreportid, list_append(items, term),
    count(*) OVER (PARTITION BY items, term) AS n
  FROM grown JOIN held USING (dataset_id, safetyreportid)
  WHERE len(items) < 4 AND term > items[-1]
  QUALIFY n >= 10 AND 1000 * n >= (SELECT count(*) FROM case_table)
)
SELECT DISTINCT array_to_string(items, ',') AS terms, len(items)::INT AS set_size, n_cases,
  n_cases / (SELECT count(*) FROM case_table) AS support
FROM grown WHERE len(items) > 1
