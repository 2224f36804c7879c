"""Test SimHash fingerprints, bit-sliced Hamming search and grouping against reference versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from caseloom.llm import simhash
from caseloom.llm.bit_slices import find_hamming_neighbours
from caseloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_df,
    make_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_near_pairs(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def components(nodes, edges) -> dict[int, frozenset]:
    component_of = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_of[a]:
            component_of.update(
                dict.fromkeys(
                    component_of[a] | component_of[b], component_of[a] | component_of[b]
                )
            )
    return component_of


def make_clustered_fingerprints(count: int, max_flips: int) -> list[int]:
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(fingerprints))


def make_near_duplicate_docs() -> list[tuple]:
    return [
        (n, f"{generate_prose(n % 5, 300)} {generate_prose(n, n % 9)}")
        for n in range(80)
    ] + make_edge_case_docs()


@pytest.mark.parametrize("stretch_bytes", [1, 7, 1 << 18])
def test_fingerprints_match_reference(monkeypatch, stretch_bytes):
    monkeypatch.setattr(simhash, "STRETCH_BYTES", stretch_bytes)
    for text in [
        "",
        " \n",
        "One",
        "ONE \x0btwo",
        "a b c d",
        "É\xa0\x1c a a a a",
        generate_prose(1, 99),
    ]:
        assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_hamming_neighbours_match_brute_force_within_bounds(radius):
    fingerprints = make_clustered_fingerprints(300, radius + 2)
    rng = random.Random(radius)
    bounds = np.array(
        [sorted(rng.choices(range(len(fingerprints) + 1), k=2)) for _ in fingerprints]
    )
    values = np.array(fingerprints, np.uint64)
    actual = [
        pair
        for batch in find_hamming_neighbours(values, values, *bounds.T, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (a, b)
        for a, (start, end) in enumerate(bounds)
        for b in range(start, end)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("tile_size", [2, 30])
def test_bucket_splitting_and_tiling_preserve_connected_components(spark, tile_size):
    fingerprints = [
        to_signed_int64(value) for value in make_clustered_fingerprints(700, 3)
    ]
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = find_near_duplicate_edges(fingerprints_df, tile_size=tile_size).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, reference_near_pairs(fingerprints, 2)
    )


def test_labels_each_row_with_min_doc_id_of_its_component(spark):
    rows = [
        (doc_id, to_signed_int64(reference_fingerprint(text)))
        for doc_id, text in make_near_duplicate_docs()
    ]
    fingerprints = {value for _, value in rows}
    component_of = components(fingerprints, reference_near_pairs(fingerprints, 2))
    expected = Counter()
    for doc_id, value in rows:
        ids = [other_id for other_id, other in rows if other in component_of[value]]
        expected[doc_id, value, min(set(ids) - {None}, default=None), len(ids)] += 1
    assert max(map(len, component_of.values())) > 2
    assert (
        collect_multiset(
            find_near_duplicate_groups(
                with_conflicting_columns(documents(spark, make_near_duplicate_docs()))
            )
        )
        == expected
    )


def test_keeps_exactly_one_complete_row_per_group(spark):
    duplicates = [
        (n, generate_prose("crowd", 40).upper().replace("É", "é"))
        for n in range(1, 900)
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [(0, generate_prose("crowd", 40)), *duplicates, *make_edge_case_docs()],
        )
    )
    drop_condition = "doc_id between 1 and 899 or doc_id in (902, 903) or doc_id is null and text is null"
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        docs.filter(f"({drop_condition}) is not true").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
