-- Raw rows with their cells trimmed, numbers read and packed cells cut into lists.
WITH patterns AS (
  SELECT *, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$' AS padding,
    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number
  FROM line_listing
)
SELECT * EXCLUDE (padding, number),
  regexp_replace(serious, padding, '', 'g') AS trimmed_serious,
  regexp_replace(fulfillexpeditecriteria, padding, '', 'g') AS trimmed_expedited,
  regexp_replace(receivedate, padding, '', 'g') AS trimmed_date,
  regexp_replace(patient_patientonsetage, padding, '', 'g') AS trimmed_age,
  lower(regexp_replace(patient_patientonsetageunit, padding, '', 'g')) AS age_unit,
  CASE WHEN regexp_full_match(trimmed_age, number) THEN try_cast(trimmed_age AS DOUBLE) END
    AS age_number,
  CASE WHEN regexp_full_match(trimmed_date, number) THEN try_cast(trimmed_date AS DOUBLE) END
    AS date_number,
  list_filter(
    list_transform(string_split(coalesce(patient_reaction_reactionmeddrapt, ''), ','),
      lambda piece: regexp_replace(piece, padding, '', 'g')),
    lambda piece: piece <> '') AS terms,
  list_filter(
    list_transform(string_split(coalesce(patient_reaction_reactionoutcome, ''), ','),
      lambda piece: regexp_replace(piece, padding, '', 'g')),
    lambda piece: piece <> '') AS outcomes
FROM patterns
