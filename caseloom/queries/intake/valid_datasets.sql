-- The registered datasets that have no error.
-- uses: validation_report
SELECT * FROM datasets
WHERE dataset_id NOT IN (SELECT dataset_id FROM validation_report WHERE severity = 'error')
