-- The distinct numbers of each draft.
-- uses: text_numbers
SELECT draft_id, unnest(numbers) AS number_text FROM narratives JOIN text_numbers ON body = draft_text
