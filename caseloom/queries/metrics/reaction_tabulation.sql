-- Reactions and distinct cases per term.
-- uses: reaction_table
SELECT dataset_id, term, count(*) AS n_reactions,
  count(*) FILTER (seriousness = 'serious') AS n_serious,
  count(*) FILTER (seriousness = 'not_serious') AS n_not_serious,
  count(*) FILTER (seriousness = 'unknown') AS n_unknown,
  count(*) FILTER (outcome = 'fatal') AS n_fatal,
  count(DISTINCT safetyreportid) AS n_cases, min(received_date) AS first_received
FROM reaction_table GROUP BY ALL
