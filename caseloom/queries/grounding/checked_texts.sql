-- Every text that is checked: the drafts, and the published edits, which have no draft id.
-- uses: apply_reviews
SELECT draft_id, dataset_id, section_name, draft_text AS body FROM narratives
UNION ALL
SELECT NULL, dataset_id, section_name, edited_text
FROM apply_reviews JOIN report_sections USING (section_name)
WHERE status IN ('approved', 'edited') AND edited_text <> '' AND fixed_text IS NULL
