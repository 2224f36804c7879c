-- Neighbouring terms that nearly always stand in rows short of an outcome.
-- uses: trimmed_rows
WITH neighbours AS (
  SELECT terms[i] AS left_term, terms[i + 1] AS right_term, len(terms) > len(outcomes) AS is_short,
    count(*) OVER (PARTITION BY terms[i]) AS n_left
  FROM (SELECT terms, outcomes, generate_subscripts(terms, 1) AS i FROM trimmed_rows)
)
SELECT left_term, right_term, count(*) AS n_adjacent, count(*) FILTER (is_short) AS n_short, n_left
FROM neighbours WHERE right_term IS NOT NULL GROUP BY left_term, right_term, n_left
HAVING n_adjacent >= 3 AND 2 * n_adjacent >= n_left AND 10 * n_short >= 9 * n_adjacent
