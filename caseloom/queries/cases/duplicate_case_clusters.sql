-- The earliest case and the size of everything that a chain of pairs reaches.
-- uses: duplicate_case_pairs, case_table
WITH RECURSIVE links AS (
  SELECT dataset_id, case_a AS source, case_b AS target FROM duplicate_case_pairs
  UNION ALL SELECT dataset_id, case_b, case_a FROM duplicate_case_pairs
), reached AS (
  SELECT dataset_id, source AS origin, source FROM links
  UNION SELECT dataset_id, origin, target FROM reached JOIN links USING (dataset_id, source)
)
SELECT r.dataset_id, origin AS safetyreportid, arg_min(source, row_order) AS master_case,
  count(DISTINCT source) AS cluster_size
FROM reached r JOIN case_table c ON c.dataset_id = r.dataset_id AND c.safetyreportid = source
GROUP BY r.dataset_id, origin
