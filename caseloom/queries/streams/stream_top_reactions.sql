-- The leading terms per product and quarter once all rows have arrived.
-- uses: reaction_table
WITH counted AS (
  SELECT product_name, date_trunc('quarter', report_date)::DATE AS quarter_start, term,
    count(*) AS n_reactions
  FROM reaction_table JOIN line_listing USING (dataset_id, row_order) JOIN datasets USING (dataset_id)
  WHERE report_date IS NOT NULL GROUP BY ALL
)
SELECT product_name, quarter_start,
  row_number() OVER (
    PARTITION BY product_name, quarter_start ORDER BY n_reactions DESC, term)::INT AS rank_no,
  term, n_reactions
FROM counted QUALIFY rank_no <= 10
