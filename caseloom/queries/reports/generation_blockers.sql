-- What held each report of the generate job back: a whole dataset, a failed call or an open review.
-- uses: generate_narratives, valid_datasets, parsed_states, apply_reviews
WITH sections AS (
  SELECT dataset_id, section_name, n.error, attempts, coalesce(p.error, n.error) AS failure,
    coalesce(status, 'pending') AS review_status, coalesce(reviewer_notes, '') AS notes,
    CASE WHEN dataset_id NOT IN (SELECT dataset_id FROM valid_datasets) THEN 'invalid'
      WHEN count(n.error) OVER (PARTITION BY dataset_id) > 0 THEN 'generation_failed'
      WHEN dataset_id IN (SELECT dataset_id FROM parsed_states WHERE NOT is_readable)
        THEN 'bad_review_state'
      ELSE 'blocked' END AS held_as
  FROM generate_narratives n JOIN section_prompts p USING (dataset_id, section_name)
  LEFT JOIN apply_reviews USING (dataset_id, section_name)
), answered AS (
  SELECT DISTINCT dataset_id, section_name, attempt AS attempts, http_status, reply_body
  FROM model_replies WHERE http_status IS NOT NULL AND attempt > 0
)
SELECT dataset_id, section_name, held_as AS status, failure AS cause, attempts, http_status,
  reply_body AS detail
FROM sections LEFT JOIN answered USING (dataset_id, section_name, attempts)
WHERE held_as = 'generation_failed' AND error IS NOT NULL
UNION ALL
SELECT dataset_id, section_name, held_as, review_status, NULL, NULL, notes
FROM sections WHERE held_as = 'blocked' AND review_status NOT IN ('approved', 'edited')
UNION ALL
SELECT DISTINCT dataset_id, '', held_as, held_as, NULL::INT, NULL::INT, NULL::VARCHAR
FROM sections WHERE held_as IN ('invalid', 'bad_review_state')
