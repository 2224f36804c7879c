-- The distinct numbers in each distinct text or display value.
-- uses: checked_texts, evidence_values
WITH texts AS (SELECT body FROM checked_texts UNION SELECT display_value FROM evidence_values),
masked AS (
  -- Twice, as two phrases may share the one character between them.
  SELECT body, list_reduce([body, '', ''], lambda rest, unused: regexp_replace(rest,
    '(?i)(^|[^\pL\pN_])15[\t-\r\x85\pZ]*[-\x{2010}-\x{2015}]?[\t-\r\x85\pZ]*day($|[^\pL\pN_])',
    '\1 \2', 'g')) AS rest
  FROM texts
)
SELECT body, list_distinct([replace(number, ',', '') FOR number IN regexp_extract_all(
  regexp_replace(rest, ',([0-9]{4})', ' \1', 'g'),
  '(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?')]) AS numbers
FROM masked
