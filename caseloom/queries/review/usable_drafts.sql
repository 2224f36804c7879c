-- The drafts that have a text and belong to a report section.
SELECT * FROM narratives SEMI JOIN report_sections USING (section_name) WHERE draft_text IS NOT NULL
