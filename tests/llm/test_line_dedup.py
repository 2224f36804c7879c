"""Test chunk deduplication against a reference implementation and injected duplicate passages."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby

import xxhash
from pyspark.sql.functions import length

from caseloom.llm import line_dedup
from caseloom.llm.line_dedup import (
    ChunkingConfig,
    drop_duplicate_chunks,
    remove_duplicate_chunks,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)


def lines(seed: object, count: int) -> list[str]:
    return [generate_prose((seed, i), 8) for i in range(count)]


def run_line_dedup(spark, rows, **config_kwargs) -> Counter:
    docs = with_conflicting_columns(documents(spark, rows))
    return collect_multiset(
        remove_duplicate_chunks(docs, ChunkingConfig(**config_kwargs)).select(
            "doc_id", "text"
        )
    )


def reference_chunks(run: list[str]) -> list[tuple[str, ...]]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in run]
    pair_hashes = [(a << 1 | a >> 63) ^ b for a, b in zip(hashes, hashes[1:])]
    rolling = [None, *((value + 2**63) % 2**64 for value in pair_hashes)]
    peaks = [
        i
        for i in range(2, len(run) - 1)
        if rolling[i - 1] < rolling[i] > rolling[i + 1]
    ]
    return [
        tuple(run[i : min(i + 16, end)])
        for start, end in zip([0, *peaks], [*peaks, len(run)])
        for i in range(start, end, 16)
    ]


def reference_chunk_dedup(
    texts: list[list[str | None]],
) -> tuple[list[list[str | None]], set]:
    """Return texts masked to each chunk's first occurrence, and the line positions to remove."""
    counts = Counter(line for text in texts for line in text if line)
    masked_texts, removed, seen = [], set(), set()
    for doc_id, text in enumerate(texts):
        masked = []
        for is_repeated, run in groupby(text, lambda line: counts[line] > 1):
            for chunk in reference_chunks(list(run)) if is_repeated else [tuple(run)]:
                if is_repeated and len(chunk) > 1 and chunk in seen:
                    removed |= {(doc_id, len(masked) + i) for i in range(len(chunk))}
                masked += (
                    chunk if is_repeated and chunk not in seen else [None] * len(chunk)
                )
                seen.add(chunk)
        masked_texts.append(masked)
    return masked_texts, removed


def reference_repeated_passages(texts: list[list[str]]) -> set:
    """Return line positions in passages of over 50 words with an earlier, non-overlapping copy."""
    removed, first_ends = set(), {}
    for doc_id, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            passage = "\n".join(text[start:end])
            first_end = first_ends.setdefault(passage, (doc_id, end))
            if first_end <= (doc_id, start) and len(passage.split()) > 50:
                removed |= {(doc_id, i) for i in range(start, end)}
    return removed


def test_line_dedup_matches_reference(spark):
    rng = random.Random(3)
    shared = lines("shared", 60)
    texts = [["again"] * 70]
    for n in range(120):
        start = rng.randrange(60)
        passage = shared[start : start + rng.randint(0, 25)]
        texts.append(
            [*lines(n, n % 4), *passage, *lines(-n, n % 3), "hot line", "hot too"]
        )
    masked_texts, removed = reference_chunk_dedup(texts)
    removed |= reference_chunk_dedup(masked_texts)[1] | reference_repeated_passages(
        texts
    )
    expected = Counter()
    for doc_id, text in enumerate(texts):
        remaining_lines = [
            line for i, line in enumerate(text) if (doc_id, i) not in removed
        ]
        expected[doc_id, "\n".join(remaining_lines)] += 1
    actual = run_line_dedup(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    )
    assert actual == expected
    assert {line for _, text in actual for line in text.splitlines()} == set().union(
        *texts
    )


def test_removes_duplicate_passages_at_any_offset_and_keeps_other_lines(spark):
    passage = lines("passage", 30)
    paragraph = generate_prose("paragraph", 51)
    short = generate_prose("short", 50)
    rows = [
        (0, "\n".join([*passage, "-", paragraph, "--", short])),
        *make_edge_case_docs(),
    ]
    expected = list(rows)
    for n in range(1, 8):
        prefix, (a, b) = lines(n, n), lines(-n, 2)
        passage_text = ("\n \n" if n % 2 else "\n").join(passage)
        doc_id = n if n < 7 else None
        rows.append(
            (doc_id, "\n".join(["", *prefix, passage_text, a, paragraph, b, short, ""]))
        )
        expected.append((doc_id, "\n".join(["", *prefix, a, b, short, ""])))
    assert run_line_dedup(spark, rows) == Counter(expected)


def test_repeated_passage_in_duplicated_documents_leaves_at_most_boundary_lines(spark):
    rows, allowed = [], {}
    for n in range(24):
        prefix, passage, suffix = (
            lines((n, "a"), 1 + n % 5),
            lines(n % 4, 7),
            lines((n, "b"), 3),
        )
        text = "\n".join([*prefix, *passage, *suffix])
        rows += [(n, text), (100 + n, text)]
        remainders = (
            [passage] if n < 4 else [[], passage[:1], passage[-1:], passage[::6]]
        )
        allowed |= {
            n: ["\n".join(prefix + remainder + suffix) for remainder in remainders],
            100 + n: [""],
        }
    actual = run_line_dedup(spark, rows)
    assert actual.total() == len(rows)
    assert all(text in allowed[doc_id] for doc_id, text in actual)


def test_keeps_only_first_occurrence_of_long_line_regardless_of_context(spark):
    rng = random.Random(5)
    paragraphs = [generate_prose(n, 51 + n) for n in range(12)]
    texts = [rng.choices(paragraphs + lines("common", 12), k=9) for _ in range(60)]
    docs = documents(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    )
    actual = remove_duplicate_chunks(docs).collect()
    remaining_lines = [
        (line, row.doc_id) for row in actual for line in row.text.splitlines()
    ]
    for paragraph in paragraphs:
        first_doc_id = next(
            doc_id for doc_id, text in enumerate(texts) if paragraph in text
        )
        assert [doc_id for line, doc_id in remaining_lines if line == paragraph] == [
            first_doc_id
        ]
    assert all(row.n_lines_removed + len(row.text.splitlines()) == 9 for row in actual)


def test_removes_duplicate_passage_of_short_lines_next_to_frequent_line(spark):
    passage = [generate_prose("p1", 30), generate_prose("p2", 21)]
    at_threshold = [generate_prose("f1", 30), generate_prose("f2", 20)]
    unique = lines("own", 8)
    frequent_line = "Share this."
    texts = [
        [unique[0], *passage, unique[1], *at_threshold],
        [unique[2], frequent_line, *passage, unique[3], frequent_line, *at_threshold],
        [unique[4], frequent_line, unique[5]],
        [unique[6], *passage, frequent_line, unique[7]],
    ]
    rows = [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    deduped = [
        (doc_id, text.replace("\n".join([*passage, ""]), ""))
        for doc_id, text in rows[1:]
    ]
    assert run_line_dedup(spark, rows) == Counter([rows[0], *deduped])


def test_removes_entire_duplicate_passages_and_counts_each_line_once(spark):
    rng = random.Random(7)
    line_pool = [generate_prose(n, n) for n in (1, 2, 3, 9, 17, 24, 26, 30, 50, 51)]
    texts = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(150)]
    docs = documents(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    )
    removed, remaining_lines = set(), set()
    for doc_id, text, n_lines_removed, removed_spans, _ in remove_duplicate_chunks(
        docs
    ).collect():
        positions = [
            start + i for start, n_lines in removed_spans for i in range(n_lines)
        ]
        assert len(set(positions)) == len(positions) == n_lines_removed
        assert text == "\n".join(
            line for i, line in enumerate(texts[doc_id]) if i not in positions
        )
        removed |= {(doc_id, i) for i in positions}
        remaining_lines |= set(text.splitlines())
    assert removed >= reference_repeated_passages(texts)
    assert remaining_lines == set(line_pool)


def test_overlapping_or_hash_colliding_passages_are_not_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_line_hash", lambda line: length(line).cast("bigint")
    )
    rows = [(1, "a b\na b\na b"), (2, "a b\na B")]
    assert run_line_dedup(spark, rows, passage_words=3) == Counter(rows)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_line_hash", lambda line: length(line).cast("bigint")
    )
    long_line = generate_prose("long", 80)
    rows = [(1, "ab\ncd"), (2, "ab\ncD"), (3, "ab\ncd"), (4, long_line), (5, long_line)]
    assert run_line_dedup(spark, rows, passage_words=None) == Counter(
        [*rows[:2], (3, ""), *rows[3:]]
    )


def test_drop_duplicate_chunks_preserves_columns_and_drops_only_emptied_documents(
    spark,
):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a\nb"), (2, "a\nb"), (3, "a\nb\nc"), (4, None)])
    )
    expected_df = with_conflicting_columns(
        documents(spark, [(1, "a\nb"), (3, "c"), (4, None)])
    )
    assert collect_multiset(drop_duplicate_chunks(docs)) == collect_multiset(
        expected_df
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_line_dedup(spark, [])


def test_lines_removed_only_by_passage_rule_are_counted_separately(spark):
    shared = [
        "first\nsecond",
        generate_prose("long", 51),
        generate_prose("not quite", 50),
    ]
    texts = {
        n: "".join(f"{part}\n{n} {i}\n" for i, part in enumerate(shared))
        for n in (1, 2)
    }
    docs = documents(spark, texts.items())
    counts = remove_duplicate_chunks(docs).select(
        "doc_id", "n_lines_removed", "n_passage_lines"
    )
    assert sorted(counts.collect()) == [(1, 0, 0), (2, 3, 1)]
