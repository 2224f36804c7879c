-- Drafted sections that are unknown or lack required evidence.
-- uses: evidence_table
WITH requests AS (SELECT DISTINCT dataset_id, section_name FROM narratives), needed AS (
  SELECT dataset_id, section_name, unnest(required_evidence) AS evidence_id
  FROM requests JOIN report_sections USING (section_name)
  UNION
  SELECT *, 'listing.expedited_case_ids' FROM requests WHERE section_name = 'serious_alerts'
)
SELECT *, 'not_computed' AS problem
FROM needed ANTI JOIN evidence_table USING (dataset_id, evidence_id)
UNION ALL
SELECT *, '', 'unknown_section' FROM requests ANTI JOIN report_sections USING (section_name)
