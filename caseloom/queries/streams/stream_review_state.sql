-- The review entries once all commands have arrived.
-- uses: review_state, accepted_commands
SELECT s.* EXCLUDE (n_commands), max(event_id) AS last_event_id
FROM review_state s JOIN accepted_commands USING (dataset_id, section_name) GROUP BY ALL
