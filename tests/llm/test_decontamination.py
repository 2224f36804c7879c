"""Test the Wu-Manber search against a brute-force n-gram matcher."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.llm.decontamination import (
    HitCollector,
    drop_contaminated,
    find_contamination,
)
from caseloom.llm.words import TokenizedTexts
from caseloom.llm.wu_manber import build_index_shard, load_indexes
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_df,
    make_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import capture_executed_plans

ITEMS_SCHEMA = "item_id bigint, text string"
# The last two words differ only in their middle character.
VOCABULARY = [
    "a",
    "A",
    "b",
    "é",
    "É",
    ", ",
    "\n",
    "_",
    "x" * 9 + "1" + "x" * 9,
    "x" * 19,
]
texts = st.lists(st.sampled_from(VOCABULARY), max_size=200).map(" ".join)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_hits(text: str | None, items, ngram_size: int = 13) -> tuple:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        n = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, item_ids - {None}))),
    )


def make_index(items, ngram_size: int):
    shards = [
        build_index_shard(pa.array([text]), pa.array([str(n)]), ngram_size)
        for n, text in items
    ]
    [index] = load_indexes(shards, 1 << 20)
    return index


def search_index(index, docs: list[str]) -> list[list]:
    collector = HitCollector(pa.array(docs))
    collector.search(index)
    return [column.to_pylist() for column in collector.columns()]


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(texts, min_size=1, max_size=8),
    st.lists(texts, max_size=4),
    st.integers(1, 7),
)
def test_search_matches_brute_force(docs, item_texts, ngram_size):
    items = list(enumerate(item_texts))
    n_words, hits, ids = search_index(make_index(items, ngram_size), docs)
    actual = list(zip(n_words, map(tuple, hits), map(tuple, ids)))
    assert actual == [expected_hits(text, items, ngram_size) for text in docs]


@settings(deadline=None, database=None, max_examples=60)
@given(texts, st.lists(texts, max_size=3), st.integers(1, 7), st.integers(1, 40))
def test_search_finds_all_ngrams_for_any_chunk_size(
    doc, item_texts, ngram_size, chunk_bytes
):
    items = list(enumerate([*item_texts, doc[len(doc) // 2 :]]))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("caseloom.llm.words.STRETCH_BYTES", chunk_bytes)
        [n_words], [hits], [ids] = search_index(make_index(items, ngram_size), [doc])
    assert (n_words, tuple(hits), tuple(ids)) == expected_hits(doc, items, ngram_size)


def test_shift_table_skips_most_words(monkeypatch):
    index = make_index([(n, generate_prose(n, 40)) for n in range(50)], 13)
    visited = []
    original_hashes = TokenizedTexts.hashes
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        lambda self, pos: visited.extend(pos) or original_hashes(self, pos),
    )
    search_index(index, [generate_prose("clean", 20_000)])
    assert len(visited) < 20_000 / 3


@pytest.mark.parametrize("index_bytes", [1 << 20, 1500])
def test_flags_contamination_by_matched_word_ratio(spark, index_bytes):
    items = [(n, generate_prose(("item", n), 13 + 3 * n)) for n in range(12)]
    items += [items[2], (20, items[2][1]), (21, "Tiny, item!")]
    items += [(22, None), (23, "..."), (None, "no id")]
    rng = random.Random(4)
    rows = [
        (1, f"{items[0][1]} {generate_prose(1, 247)}"),
        (2, f"{items[0][1]} {generate_prose(2, 248)}"),
    ]
    rows += [
        (3, "TINY item; no-id"),
        (4, "ends tiny"),
        (5, "item starts"),
        *make_edge_case_docs(),
    ]
    for n in range(10, 60):
        sources = rng.sample(items[:12], 2)
        excerpts = (" ".join(text.split()[rng.randrange(9) :]) for _, text in sources)
        rows.append((n, f" {generate_prose(n, n * 9)} ".join(excerpts)))
    result = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        make_df(spark, items, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )
    with capture_executed_plans(spark) as plans:
        actual = result.collect()
    assert "".join(plans).count("Location:") == 1 and "Exchange" not in "".join(plans)
    hits = Counter(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids)) for r in actual
    )
    assert hits == Counter(
        (doc_id, *expected_hits(text, items)) for doc_id, text in rows
    )
    flags = {row.doc_id: row.contaminated for row in actual}
    assert [flags[n] for n in (1, 2, 3, 4, 901, 902)] == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]


def test_drops_contaminated_docs_and_handles_empty_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (2, "b a"), (3, None), (3, None)])
    )
    items = make_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert collect_multiset(drop_contaminated(docs, items)) == collect_multiset(
        docs.filter("doc_id > 1")
    )
    assert collect_multiset(
        drop_contaminated(docs, items.limit(0))
    ) == collect_multiset(docs)
    assert find_contamination(docs.limit(0), items).collect() == []
