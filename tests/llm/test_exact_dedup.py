"""Test exact deduplication against a reference that groups by normalised text."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, substring

from caseloom.llm import exact_dedup
from caseloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
    forbid_python_workers,
)

WHITESPACE_DOCS = [
    (1, "a  b"),
    (2, "a\t\r\n\x0b\x0cb"),
    (3, "a b "),
    (4, " a b"),
    (5, "A b"),
    (6, "a\xa0b"),
]


def expected_dedup_rows(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return expected


def test_keeps_smallest_id_per_duplicate_group(spark):
    shared_prefix_docs = [
        (10 + n, generate_prose("start", 40) + "x" * (n % 3)) for n in range(9)
    ]
    rows = [
        *WHITESPACE_DOCS,
        *shared_prefix_docs,
        *make_edge_case_docs(),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    with forbid_python_workers(spark):
        assert collect_multiset(mark_exact_duplicates(docs)) == expected_dedup_rows(
            rows
        )


def test_splits_large_groups_and_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: sha2(substring(text, 1, 9), 256)
    )
    captured = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured.append(original_materialize(df)) or captured[-1],
    )
    rows = [(n, "x" * 50 + str(n % 2 if n > 60 else n % 7)) for n in range(1500)] * 2
    actual = collect_multiset(
        mark_exact_duplicates(documents(spark, rows)).drop("text_sha256")
    )
    assert actual == Counter(row[:-1] for row in expected_dedup_rows(rows).elements())
    assert captured[-1].agg(F.max("group_size")).first()[0] < len(rows) / 8


def test_drop_keeps_one_row_per_group_with_all_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*WHITESPACE_DOCS, (1, "a  b"), (8, None), (9, "")])
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated) == collect_multiset(
        docs.filter("doc_id not in (2, 9)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
