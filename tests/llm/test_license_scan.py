"""Test license scanning against a full-text edit-distance matrix. Notice edits are synthetic."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseloom.llm import license_scan, words
from caseloom.llm.alignment import occurrences
from caseloom.llm.license_scan import (
    SpanVerifier,
    find_candidate_spans,
    scan_licenses,
    prefilter_texts,
)
from caseloom.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)

MIT_NOTICE = next(
    template for template in TEMPLATES if template.label == "mit" and template.tolerance
)


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_occurrences(pattern: list, text: list, max_edits: int) -> list[tuple]:
    """Find approximate matches using a matrix of (minimum edits, shortest span length) cells."""
    column = [(i, 0) for i in range(len(pattern) + 1)]
    candidates = []
    matches = []
    for end, word in enumerate(text, start=1):
        prev_column, column = column, [(0, 0)]
        for i, pattern_word in enumerate(pattern):
            substitution = (
                prev_column[i][0] + (word != pattern_word),
                prev_column[i][1] + 1,
            )
            insertion = prev_column[i + 1][0] + 1, prev_column[i + 1][1] + 1
            column.append(
                min(substitution, insertion, (column[i][0] + 1, column[i][1]))
            )
        if column[-1][0] <= max_edits:
            candidates.append((column[-1][0], end, end - column[-1][1]))
    for edits, end, start in sorted(candidates):
        if not edits or all(
            end <= match_start or match_end <= start
            for match_start, match_end, _ in matches
        ):
            matches.append((start, end, edits))
    return matches


def expected_matches(rows, templates) -> Counter:
    expected = Counter()
    for doc_id, text in rows:
        matches = [
            (
                start,
                end - start,
                template_no,
                template.label,
                1 - edits / len(template.words),
            )
            for template_no, template in enumerate(templates)
            for start, end, edits in reference_occurrences(
                template.words, plain_words(text), template.max_edits
            )
        ]
        expected[doc_id, len(plain_words(text)), *sorted(matches)] += 1
    return expected


def run_scan(spark, rows, *args) -> Counter:
    result = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), *args
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, *map(tuple, row.matches)) for row in result
    )


def damaged(text: str, n_edits: int, rng: random.Random) -> str:
    tokens = [word.decode() for word in plain_words(text)]
    for _ in range(n_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice([[], ["other"], ["added", tokens[i]]])
    return " ".join(tokens)


@given(
    st.text("abc", min_size=1, max_size=9),
    st.text("abcd", max_size=40),
    st.integers(0, 8),
)
def test_bit_parallel_alignment_matches_reference(pattern, text, max_edits):
    args = list(pattern), list(text), min(max_edits, len(pattern) - 1)
    assert list(occurrences(*args)) == reference_occurrences(*args)


def test_voting_finds_all_notices_within_edit_tolerance(spark):
    rng = random.Random(1)
    notices = [template for template in TEMPLATES if template.tolerance]
    rows = []
    for n in range(60):
        edited = [
            damaged(notice.text, rng.randrange(12), rng)
            for notice in rng.choices(notices, k=2)
        ]
        rows.append(
            (
                n,
                " ".join(
                    [
                        generate_prose(n, n % 7),
                        edited[0],
                        generate_prose(-n, n % 3),
                        edited[1],
                    ]
                ),
            )
        )
    actual = run_scan(spark, rows)
    assert actual == expected_matches(rows, TEMPLATES)
    assert sum(match[-1] < 1 for row in actual for match in row[2:]) > 40


@pytest.mark.parametrize(("gram_words", "is_broadcast"), [(2, True), (5, False)])
def test_repetitive_texts_match_reference_with_small_chunks(
    spark, monkeypatch, gram_words, is_broadcast
):
    monkeypatch.setattr(words, "STRETCH_BYTES", 7)
    monkeypatch.setattr("caseloom.llm.texts.SLICE_ROWS", 1)
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_PLACES", 999 * is_broadcast)
    rng = random.Random(2)

    def make_random_text(n_words: int) -> str:
        return " ".join(rng.choices("abc", k=n_words))

    templates = [LicenseTemplate("twice", "a a"), LicenseTemplate("once", "c")]
    templates += [
        LicenseTemplate(f"t{n}", make_random_text(n), 0.25) for n in (3, 4, 7, 12, 16)
    ]
    rows = [(n, make_random_text(n)) for n in range(50)]
    assert run_scan(spark, rows, templates, gram_words) == expected_matches(
        rows, templates
    )


def test_candidate_spans_merge_nearby_diagonals_and_ignore_isolated_votes(spark):
    edited = MIT_NOTICE.text.replace("documentation", "manuals and other documentation")
    rows = [
        (1, f"{generate_prose(1, 30)} {edited} {generate_prose(2, 99)} {edited}"),
        (2, "It is free of charge."),
    ]
    spans = find_candidate_spans(documents(spark, rows), [MIT_NOTICE])
    n_words = len(MIT_NOTICE.words)
    max_edits = MIT_NOTICE.max_edits
    assert sorted(spans.select("doc.doc_id", "start", "end", "votes").collect()) == [
        (1, start - max_edits, start + n_words + 3 + max_edits, n_words - 4)
        for start in (30, 132 + n_words)
    ]


def test_prefilter_blanks_texts_that_cannot_reach_vote_threshold(spark):
    template = LicenseTemplate("ten", "a b c d e f g h i j", 0.2)
    rows = [
        (1, "a b x d e x g h i j"),
        (2, "a b x d e x g h i x"),
        (3, generate_prose(3, 500)),
        (4, None),
    ]
    prefiltered_df = prefilter_texts(documents(spark, rows), [template])
    assert sorted(map(tuple, prefiltered_df.collect())) == [
        (doc_id, len(plain_words(text)), text if doc_id == 1 else "")
        for doc_id, text in rows
    ]
    actual = run_scan(spark, rows, [template])
    assert (
        actual == expected_matches(rows, [template])
        and actual[1, 10, (0, 10, 0, "ten", 0.8)] == 1
    )


def test_handles_edge_case_documents(spark):
    long_text = f"{generate_prose('long', 200_000)} GNU General\nPublic-LICENSE {generate_prose('more', 200_000)}"
    license_rows = [
        (1, "mit_License; MIT license"),
        (2, "submit license, MIT licenses"),
        (3, long_text),
    ]
    rows = [
        *make_edge_case_docs(),
        *license_rows,
        *license_rows[:1],
        (1, "Apache License"),
        (None, "Apache License"),
    ]
    actual = run_scan(spark, rows, FAMILY_NAMES)
    assert actual == expected_matches(rows, FAMILY_NAMES)
    assert actual[1, 4, (0, 2, 0, "mit", 1.0), (2, 2, 0, "mit", 1.0)] == 2


def test_span_verifier_peak_memory_stays_low_with_many_matches():
    n_names = 10_000
    texts = pa.array(["MIT license " * n_names])
    candidates = [
        {"template_no": 0, "start": 2 * n, "end": 2 * n + 2} for n in range(n_names)
    ]
    verifier = SpanVerifier(FAMILY_NAMES)
    spans = pa.array([candidates])
    tracemalloc.start()
    [matches] = verifier(texts, spans)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches.flatten().field("first_word").to_pylist() == list(
        range(0, 2 * n_names, 2)
    )
    assert peak_bytes < 200 * n_names


def test_empty_input_returns_no_rows(spark):
    assert not run_scan(spark, [])


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="needs words"):
        LicenseTemplate("none", "...")
