-- The first match outside a denial, for each checked text and active pattern.
-- uses: checked_texts, dataset_sections, text_sentences
WITH plain AS (
  -- DuckDB's word boundaries are ASCII, so other letters and spaces get ASCII stand-ins.
  SELECT *,
    regexp_replace(regexp_replace(body, '[^\x00-\x7f\PL]', 'q', 'g'), '[\v\x85\pZ]', ' ', 'g')
      AS plain_body,
    regexp_escape(regexp_replace(product_name, '[^\x00-\x7f\PL]', 'q', 'g')) AS plain_product
  FROM checked_texts JOIN dataset_sections USING (dataset_id, section_name)
), searched AS (
  SELECT draft_id, dataset_id, section_name, body, pattern_id,
    '(?i)' || replace(regex, '@PRODUCT@', plain_product) AS pattern,
    regexp_extract_all(plain_body, pattern) AS found,
    CASE WHEN len(found) > 0 THEN regexp_split_to_array(plain_body, pattern) END AS gaps
  FROM plain JOIN claim_rules
    ON gate IS NULL OR contains(lower(coalesce(array_to_string(limitations, ' '), '')), gate)
), placed AS (
  SELECT *, length(found[i]) AS n_characters,
    (1 + list_sum([length(x) FOR x IN gaps[:i] || found[:i]]) - n_characters)::BIGINT AS start_at
  FROM (SELECT *, generate_subscripts(found, 1) AS i FROM searched)
), asserted AS (
  SELECT draft_id, dataset_id, section_name, pattern_id,
    regexp_replace(arg_min(substr(p.body, start_at, n_characters), start_at),
      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS said
  FROM placed p JOIN text_sentences s ON p.body = s.body AND start_at BETWEEN first_at AND last_at
  WHERE NOT is_denial GROUP BY ALL
)
SELECT draft_id, dataset_id, section_name, pattern_id, rule_name, pattern_index,
  if(length(said) > 100, left(said, 100) || '...', said) AS phrase, reason
FROM asserted JOIN claim_rules USING (pattern_id)
