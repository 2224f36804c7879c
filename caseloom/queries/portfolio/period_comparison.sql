-- Each period's term counts against the product's earlier periods.
-- uses: reaction_table
WITH counted AS (SELECT dataset_id, term, count(*) AS n FROM reaction_table GROUP BY ALL),
vocabulary AS (SELECT DISTINCT product_name, term FROM counted JOIN datasets USING (dataset_id))
SELECT dataset_id, term, coalesce(n, 0) AS n_reactions,
  lag(n_reactions) OVER periods AS n_previous,
  (sum(n_reactions) OVER periods)::BIGINT AS n_cumulative,
  n_cumulative = n_reactions AS is_new
FROM datasets JOIN vocabulary USING (product_name) LEFT JOIN counted USING (dataset_id, term)
WINDOW periods AS (PARTITION BY product_name, term ORDER BY locked_at, dataset_id)
QUALIFY n_reactions > 0 OR n_previous > 0
