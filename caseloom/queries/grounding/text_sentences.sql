-- The pieces of each distinct text, with their places and whether they are denials.
-- uses: checked_texts
WITH cut AS (
  SELECT DISTINCT body, regexp_extract_all(body, '[^.!?;\n]*[.!?;\n]|[^.!?;\n]+') AS pieces
  FROM checked_texts
), pieces AS (
  SELECT body, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no FROM cut
)
SELECT body, piece_no,
  sum(length(piece)) OVER (PARTITION BY body ORDER BY piece_no) AS last_at,
  last_at - length(piece) + 1 AS first_at,
  regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS sentence,
  regexp_matches(regexp_replace(piece, '[\t-\r\x85\pZ]+', ' ', 'g'),
    '(?i)(^|[^\pL\pN_])(unavailable|cannot be (assessed|evaluated|determined|established)'
    || '|(no|not) ([\pL\pN_]+ ){0,6}(assessed|evaluated|determined|established|supplied|provided'
    || '|available|performed|conducted|measured|given|taken|claimed|inferred|withdrawn|suspended'
    || '|issued|initiated|implemented))($|[^\pL\pN_])') AS is_denial
FROM pieces
