-- Every section of every registered dataset, with the settings of both.
SELECT * EXCLUDE (settings), settings.*
FROM (SELECT *, unnest((SELECT list(s) FROM report_sections s)) AS settings FROM datasets)
