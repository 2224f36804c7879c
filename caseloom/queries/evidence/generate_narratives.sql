-- The first of three recorded attempts that decides each prompt.
-- uses: section_prompts
WITH deciding AS (
  SELECT *, CASE WHEN json_valid(reply_body) THEN reply_body -> '$.choices[0].message.content' END
    AS content
  FROM model_replies
  WHERE attempt BETWEEN 1 AND 3
    AND (http_status = 200 OR http_status BETWEEN 400 AND 499 AND http_status <> 429)
  QUALIFY row_number() OVER (PARTITION BY dataset_id, section_name ORDER BY attempt) = 1
), judged AS (
  SELECT dataset_id, section_name, content ->> '$' AS said, model_name, attempt,
    CASE WHEN error IS NOT NULL THEN 'bad_prompt' WHEN attempt IS NULL THEN 'exhausted'
      WHEN http_status <> 200 THEN 'refused'
      WHEN json_type(content) IS DISTINCT FROM 'VARCHAR' THEN 'bad_reply'
      WHEN said = '' THEN 'empty_reply' END AS failure
  FROM section_prompts LEFT JOIN deciding USING (dataset_id, section_name)
)
SELECT dataset_id, section_name,
  if(failure IS NULL, regexp_replace(said, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), NULL)
    AS narrative,
  if(failure IS NULL, model_name, NULL) AS model_name,
  if(failure = 'bad_prompt', 0, coalesce(attempt, 3)) AS attempts, failure AS error
FROM judged
