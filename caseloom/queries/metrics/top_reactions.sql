-- The ten most reported terms.
-- uses: reaction_table
SELECT dataset_id,
  row_number() OVER (PARTITION BY dataset_id ORDER BY count(*) DESC, term)::INT AS rank_no,
  term, count(*) AS n_reactions
FROM reaction_table GROUP BY dataset_id, term QUALIFY rank_no <= 10
