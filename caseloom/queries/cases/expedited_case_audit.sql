-- Cases by seriousness and 15-day status, with their recorded criteria.
-- uses: case_table, reaction_table
WITH fatal AS (
  SELECT DISTINCT dataset_id, safetyreportid, true AS died FROM reaction_table WHERE outcome = 'fatal'
)
SELECT dataset_id, seriousness, expedited, count(*) AS n_cases,
  count(*) FILTER (seriousnessdeath = 'yes') AS n_death,
  count(*) FILTER (seriousnesslifethreatening = 'yes') AS n_life_threatening,
  count(*) FILTER (seriousnesshospitalization = 'yes') AS n_hospitalization,
  count(*) FILTER (seriousnessdisabling = 'yes') AS n_disabling,
  count(*) FILTER (seriousnesscongenitalanomali = 'yes') AS n_congenital,
  count(*) FILTER (seriousnessother = 'yes') AS n_other,
  count(*) FILTER (NOT list_contains(
    [seriousnessdeath, seriousnesslifethreatening, seriousnesshospitalization,
     seriousnessdisabling, seriousnesscongenitalanomali, seriousnessother], 'yes')) AS n_no_criterion,
  count(*) FILTER (died AND seriousnessdeath IS DISTINCT FROM 'yes') AS n_fatal_unflagged
FROM case_table JOIN line_listing USING (dataset_id, safetyreportid, row_order)
LEFT JOIN fatal USING (dataset_id, safetyreportid) GROUP BY ALL
