-- The first command on each draft while it was the current one.
-- uses: usable_drafts, accepted_commands
WITH assigned AS (
  SELECT draft_id, event_id, review_action,
    date_diff('microsecond', generated_at, acted_at) // 1000000 AS waited
  FROM accepted_commands JOIN usable_drafts USING (dataset_id, section_name)
  WHERE generated_at <= acted_at
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY generated_at DESC, draft_id DESC) = 1
)
SELECT draft_id, count(event_id) AS n_commands,
  coalesce(arg_min(review_action, event_id), 'none') AS decision,
  arg_min(waited, event_id) AS wait_seconds
FROM usable_drafts LEFT JOIN assigned USING (draft_id) GROUP BY draft_id
