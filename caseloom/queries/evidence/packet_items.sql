-- The evidence values that each section may quote, with their places in its packet.
-- uses: evidence_values
SELECT section_name, list_position(required_evidence, evidence_id) AS place, e.*
FROM evidence_values e JOIN report_sections ON list_contains(required_evidence, evidence_id)
