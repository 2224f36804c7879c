-- The first twentieth of each stratum, in the order of a salted hash.
-- uses: case_table
SELECT dataset_id, safetyreportid, seriousness,
  row_number() OVER (stratum ORDER BY sha256('audit:' || safetyreportid), safetyreportid) AS draw_no,
  count(*) OVER stratum AS stratum_size
FROM case_table WINDOW stratum AS (PARTITION BY dataset_id, seriousness)
QUALIFY draw_no <= (stratum_size + 19) // 20
