-- The two-by-two table of each product and term.
-- uses: reaction_table
WITH held AS (
  SELECT DISTINCT product_name, safetyreportid, term
  FROM reaction_table JOIN datasets USING (dataset_id) WHERE safetyreportid IS NOT NULL
), of_product AS (
  SELECT product_name, count(DISTINCT safetyreportid) AS n_product,
    (sum(n_product) OVER ())::BIGINT AS n_all
  FROM held GROUP BY product_name
), of_term AS (SELECT term, count(*) AS n_term FROM held GROUP BY term),
of_both AS (SELECT product_name, term, count(*) AS n_both FROM held GROUP BY ALL)
SELECT product_name, term, n_both, n_product - n_both AS n_product_only,
  n_term - n_both AS n_term_only, n_all - n_product - n_term_only AS n_neither,
  (n_both / n_product) / (nullif(n_term_only, 0) / (n_all - n_product)) AS prr,
  n_both * n_neither / nullif(n_product_only * n_term_only, 0) AS ror
FROM of_both JOIN of_product USING (product_name) JOIN of_term USING (term) WHERE n_both >= 3
