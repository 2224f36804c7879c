-- The fifteen display strings of each registered dataset.
-- uses: case_totals, case_distributions, outcome_distribution, monthly_trend
-- uses: top_reactions, top_serious_reactions
WITH expected(evidence_id, kind, fallback) AS (
  VALUES ('case.total_cases', 'count', '0'), ('case.serious_cases', 'count', '0'),
    ('case.not_serious_cases', 'count', '0'), ('case.expedited_cases', 'count', '0'),
    ('case.serious_pct', 'percent', '0.0%'),
    ('case.period_start', 'date_range', 'unknown'), ('case.period_end', 'date_range', 'unknown'),
    ('case.age_groups', 'list', ''), ('case.sex', 'list', ''), ('case.country', 'list', ''),
    ('case.reporter_qualification', 'list', ''), ('react.outcome_counts', 'list', ''),
    ('react.top_reactions', 'list', ''), ('react.top_serious_reactions', 'list', ''),
    ('trend.monthly_cases', 'list', 'no dated cases')
), totals AS (
  SELECT dataset_id, format('{:,}', COLUMNS('.*_cases')) AS '\0',
    printf('%.1f%%', serious_pct) AS serious_pct, COLUMNS('period_.*')::VARCHAR AS '\0'
  FROM case_totals
), found(dataset_id, evidence_id, shown) AS (
  SELECT dataset_id, 'case.' || figure, shown
  FROM totals UNPIVOT (shown FOR figure IN (COLUMNS(* EXCLUDE (dataset_id))))
  UNION ALL
  SELECT dataset_id, 'case.' || replace(dimension, 'age_group', 'age_groups'),
    string_agg(format('{}: {:,}', label, n_cases), ', ' ORDER BY label)
  FROM case_distributions GROUP BY dataset_id, dimension
  UNION ALL
  SELECT dataset_id, 'react.outcome_counts',
    string_agg(format('{}: {:,}', outcome, n_reactions), ', ' ORDER BY outcome)
  FROM outcome_distribution GROUP BY dataset_id
  UNION ALL
  SELECT dataset_id, 'react.top_reactions',
    string_agg(format('{} ({:,})', term, n_reactions), ', ' ORDER BY rank_no)
  FROM top_reactions GROUP BY dataset_id
  UNION ALL
  SELECT dataset_id, 'react.top_serious_reactions',
    string_agg(format('{} ({:,})', term, n_reactions), ', ' ORDER BY rank_no)
  FROM top_serious_reactions GROUP BY dataset_id
  UNION ALL
  SELECT dataset_id, 'trend.monthly_cases',
    string_agg(format('{}: {:,} ({:+})', year_month, n_cases, delta), ', ' ORDER BY year_month)
  FROM monthly_trend GROUP BY dataset_id
)
SELECT dataset_id, evidence_id, kind, coalesce(shown, fallback) AS display_value
FROM (SELECT dataset_id, unnest((SELECT list(expected) FROM expected), recursive := true) FROM datasets)
LEFT JOIN found USING (dataset_id, evidence_id)
