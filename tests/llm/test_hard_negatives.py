"""Test hard negative mining against a brute-force reference that scores every pair."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from caseloom.llm import segment_bounds
from caseloom.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    build_vector_summaries,
)
from tests.llm.corpus import collect_multiset, make_df, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, label string, embedding array<double>"


def make_clustered_vectors(n_rows: int, size: int = 32, run: int = 1) -> list[tuple]:
    """Generate clustered vectors in which each block of ``run`` components shares a mean."""
    rng = random.Random(n_rows)
    centroids = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(12)]
    return [
        (
            n,
            rng.choice("abc"),
            [centroid[i // run] + rng.gauss(0, 0.2) for i in range(size)],
        )
        for n, centroid in enumerate(rng.choices(centroids, k=n_rows))
    ]


def expected_negatives(rows, config: MiningConfig) -> Counter:
    valid_rows = [
        (vec_id, label, tuple(math.floor(config.scale * x) for x in vector))
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and None not in vector
        and all(map(math.isfinite, vector))
    ]
    expected, (min_pct, max_pct) = Counter(), config.percents
    for anchor_id, anchor_label, anchor_vector in {
        row for row in valid_rows if row[0] % 5 == 0
    }:
        scores = [
            (sum(x * y for x, y in zip(anchor_vector, row[2])), *row[:2])
            for row in valid_rows
        ]
        ranked = sorted(
            (row for row in scores if abs(row[0]) < 2**62), key=lambda r: (-r[0], r[1])
        )
        positives = [
            (score, n)
            for score, n, label in ranked
            if label == anchor_label and n != anchor_id
        ]
        negatives = [(score, n) for score, n, label in ranked if label != anchor_label]
        for pos_score, pos_id in positives[: config.n_positives]:
            hard_negatives = [
                row
                for row in negatives
                if min_pct * pos_score <= 100 * row[0] <= max_pct * pos_score
            ]
            for rank, (neg_score, neg_id) in enumerate(
                hard_negatives[: config.n_negatives], start=1
            ):
                expected[anchor_id, pos_id, rank, neg_id, pos_score, neg_score] += 1
    return expected


def run_mining(spark, rows, config: MiningConfig) -> Counter:
    df = with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    return collect_multiset(mine_hard_negatives(df, col("vec_id") % 5 == 0, config))


@pytest.mark.parametrize(
    ("mining", "sparse_share"),
    [
        (MiningConfig(), 1 / 16),
        (
            MiningConfig(
                2, 7, (80, 110), scale=2, segment_lengths=(7, 3, 1), anchors_per_block=9
            ),
            1,
        ),
        (MiningConfig(scale=10**6, segment_lengths=(64,)), 0),
    ],
    ids=["standard", "many ties", "large scores"],
)
def test_mining_matches_brute_force(spark, monkeypatch, mining, sparse_share):
    monkeypatch.setattr(segment_bounds, "SPARSE_SHARE", sparse_share)
    rows = make_clustered_vectors(600)
    assert (
        run_mining(spark, rows, mining) == expected_negatives(rows, mining) != Counter()
    )


def test_each_level_prunes_candidates_and_few_pairs_are_scored(spark):
    df = make_df(spark, make_clustered_vectors(4000, size=64, run=8), EMBEDDINGS_SCHEMA)
    summaries = build_vector_summaries(df, lit(True)).toArrow().sort_by("vec_id")
    segment_lengths = MiningConfig().segment_lengths
    search = segment_bounds.ScoreRangeSearch(
        summaries,
        3,
        lambda anchors, tile: anchors.ids[:, None] != tile.ids,
        segment_lengths,
    )
    score_ranges = pa.array([[{"lowest": -(10**9), "highest": 10**9}]] * 20)
    [batch] = summaries[:20].combine_chunks().to_batches()
    *_, scores = search(
        batch.append_column("anchor", batch[0]).append_column("windows", score_ranges)
    )

    vectors = np.array(summaries["vector"].to_pylist())
    dot_products = vectors[:20] @ vectors.T
    np.fill_diagonal(dot_products, -(10**9))
    assert scores.tolist() == (-np.sort(-dot_products)[:, :3]).ravel().tolist()
    assert (np.diff(search.n_open) < 0).all() and search.n_open[-1] < search.n_open[
        0
    ] / 10


def test_score_range_bounds_are_inclusive(spark):
    scores = {1: 96, 2: 95, 3: 50, 4: 49}
    rows = [
        (0, "a", [1.0]),
        (9, "a", [100.0]),
        *((n, "b", [x + 0.5]) for n, x in scores.items()),
    ]
    actual = run_mining(spark, rows, MiningConfig(scale=1))
    assert set(actual) == {(0, 9, 1, 2, 100, 95), (0, 9, 2, 3, 100, 50)}


def test_handles_edge_case_rows_and_many_duplicate_vectors(spark):
    rows = make_clustered_vectors(40, size=5)
    vector = rows[0][2]
    rows += [
        rows[0],
        rows[1],
        (0, "b", rows[2][2]),
        (-5, "a", vector),
        (None, "a", vector),
    ]
    rows += [
        (45, None, vector),
        (50, "a", None),
        (55, "a", [1.0, None]),
        (60, "a", [math.nan]),
    ]
    rows += [(65, "a", [-math.inf]), (70, "a", []), (71, "b", []), (75, "b", [0.0] * 5)]
    rows += [(80, "a", vector[:2]), (85, "c", vector * 300), (90, "alone", vector)]
    rows += [(95, "a", [1e9] * 5), (96, "a", [1e9] * 5), (97, "b", [9e8] * 5)]
    rows += [(101 + 5 * n, "ab"[n % 2], [0.9 * x for x in vector]) for n in range(500)]
    assert run_mining(spark, rows, MiningConfig()) == expected_negatives(
        rows, MiningConfig()
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", [1.0])]], ids=["no rows", "no anchors"])
def test_returns_no_rows_without_anchors(spark, rows):
    assert not run_mining(spark, rows, MiningConfig())
