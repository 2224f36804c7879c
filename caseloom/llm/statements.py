"""Reference DuckDB SQL for selected corpus queries, independent of the operators' algorithms."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
  FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
  row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY content)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
  SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
  SELECT item_id, least(len(words), 13) AS n, array_to_string(words[i:i + 12], ' ') AS phrase
  FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS i FROM texts)
  WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
  SELECT doc_id, n, unnest(range(1, len(words) + 1)) AS i,
    unnest([array_to_string(words[j:j + n - 1], ' ') FOR j IN range(1, len(words) + 1)]) AS phrase
  FROM texts, (SELECT DISTINCT n FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM (
    SELECT doc_id, item_id, unnest(range(i, i + n)) AS word_no
    FROM phrases JOIN windows USING (n, phrase)
  ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

URL_VERDICTS_SQL = r"""
WITH rules (verdict, rule_host, rule_path) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), places AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

# Covers only the ``query_license_findings`` columns for the three license family names.
LICENSE_NAMES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), followed AS (
  SELECT doc_id, word_no,
    concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text, '') AS opening
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS word_no FROM texts)
  WINDOW in_text AS (PARTITION BY doc_id ORDER BY word_no)
), places AS (
  SELECT doc_id, word_no, label
  FROM followed
  JOIN (
    VALUES ('mit license ', 'mit'), ('apache license ', 'apache'),
      ('general public license ', 'gpl')
  ) AS names (phrase, label) ON starts_with(opening, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word_no) AS n_base,
  min(word_no) AS first_word, max(word_no) AS last_word,
  coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
  SELECT doc_id, item_id, unnest(regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), counts AS (
  SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM counts
), factors AS (
  SELECT doc_id, term, tf,
    floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
    75 + 25 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // n_terms AS m
  FROM counts, totals
), scores AS (
  SELECT item_id, factors.doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m))) AS score
  FROM terms JOIN factors USING (term) WHERE terms.doc_id IS NULL GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
  doc_id, score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
