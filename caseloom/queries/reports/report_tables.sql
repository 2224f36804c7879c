-- The eight tables of each report, line by line.
-- uses: case_distributions, top_reactions, outcome_distribution, top_serious_reactions
-- uses: monthly_trend, dataset_sections
WITH layout(table_no, section_name, source, titles) AS (
  VALUES (1, 'summary_analysis', 'age_group', ['Age group', 'count']),
    (2, 'summary_analysis', 'sex', ['Sex', 'count']),
    (3, 'summary_analysis', 'country', ['Country', 'count']),
    (4, 'summary_analysis', 'reporter_qualification', ['Reporter qualification', 'count']),
    (5, 'reaction_analysis', 'top', ['Most frequent reactions', 'count']),
    (6, 'reaction_analysis', 'outcome', ['Reaction outcome', 'count']),
    (7, 'serious_alerts', 'top_serious', ['Reactions in serious cases', 'count']),
    (8, 'trends', 'trend', ['month', 'cases', 'delta vs prior month'])
), table_rows(dataset_id, source, line_no, cells) AS (
  SELECT dataset_id, source, unnest([1, 2]), unnest([titles, ['---' FOR x IN titles]])
  FROM dataset_sections JOIN layout USING (section_name)
  UNION ALL
  SELECT dataset_id, dimension, rank_no + 2, [label, format('{:,}', n_cases)] FROM case_distributions
  UNION ALL
  SELECT dataset_id, 'top', rank_no + 2, [term, format('{:,}', n_reactions)] FROM top_reactions
  UNION ALL
  SELECT dataset_id, 'outcome', rank_no + 2, [outcome, format('{:,}', n_reactions)]
  FROM outcome_distribution
  UNION ALL
  SELECT dataset_id, 'top_serious', rank_no + 2, [term, format('{:,}', n_reactions)]
  FROM top_serious_reactions
  UNION ALL
  SELECT dataset_id, 'trend', 2 + row_number() OVER (PARTITION BY dataset_id ORDER BY year_month),
    [year_month, format('{:,}', n_cases), format('{:+}', delta)]
  FROM monthly_trend
)
SELECT dataset_id, table_no, line_no, section_name,
  '| ' || array_to_string(cells, ' | ') || ' |' AS line
FROM table_rows JOIN layout USING (source) SEMI JOIN datasets USING (dataset_id)
