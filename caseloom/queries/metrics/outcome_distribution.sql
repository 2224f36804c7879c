-- Ranked reaction counts per outcome.
-- uses: reaction_table
SELECT dataset_id, outcome, count(*) AS n_reactions,
  row_number() OVER (PARTITION BY dataset_id ORDER BY count(*) DESC, outcome)::INT AS rank_no
FROM reaction_table GROUP BY dataset_id, outcome
