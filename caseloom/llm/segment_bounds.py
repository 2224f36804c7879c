"""Exact inner-product search that prunes candidate pairs using per-segment summary statistics.

Over a segment of ``l`` components with means ``m`` and standard deviations ``s``, the inner product
of two vectors lies within ``l (m m' ± s s')`` by the Cauchy-Schwarz inequality (cf. Hwang,
Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012). Long segments
give cheap but loose bounds. Pairs that are not pruned are checked against progressively shorter
segments, and only the remaining candidates are scored exactly.

Summaries are scaled by ``sqrt(l)`` so that each bound is a plain inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from caseloom.llm.block_search import TopKTracker
from caseloom.llm.words import to_list_array, concat_ranges

# A score's magnitude must stay below this limit so that 64-bit overflow cannot corrupt its sum.
SCORE_LIMIT = 2**62
# Chunks are searched in tiles of doubling size so that the first rows raise the thresholds early.
FIRST_TILE_ROWS, LARGEST_TILE_ROWS = 64, 1024
# If more than this fraction of a tile's pairs remain, a matrix product beats per-pair products.
SPARSE_SHARE = 1 / 16

_PAIRS_PER_BATCH = 2048
_ROUNDING_TOLERANCE = 1e-9
_FLOAT32_EXACT_LIMIT = 2**23

# Returns a boolean matrix of the (anchor, row) pairs that are eligible to match.
PairFilter = Callable[["Vectors", "Vectors"], np.ndarray]


def summary_columns(segment_lengths: Sequence[int]) -> list[str]:
    """Return the names of the columns produced by ``summarise_segments``."""
    return [
        f"{stat}_{length}"
        for length in segment_lengths
        for stat in ("means", "deviations")
    ]


def summarise_segments(
    vectors: pa.ListArray, segment_lengths: Sequence[int]
) -> Iterator[pa.ListArray]:
    """Yield scaled means, then standard deviations, per length. The last segment is zero-padded."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    for length in segment_lengths:
        n_segments = -(-sizes // length)
        segments = np.zeros((n_segments.sum(), length))
        segments.ravel()[
            concat_ranges((np.cumsum(n_segments) - n_segments) * length, sizes)
        ] = values
        yield to_list_array(segments.mean(axis=1) * np.sqrt(length), n_segments)
        yield to_list_array(segments.std(axis=1) * np.sqrt(length), n_segments)


class Vectors(NamedTuple):
    """A batch of vectors as matrices. ``levels`` holds means and deviations per segment length."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, batch: pa.RecordBatch, segment_lengths: Sequence[int]) -> Vectors:
        """Build from a record batch with ``vec_id``, ``label``, ``vector`` and summary columns."""
        components = _to_matrix(batch["vector"])
        summaries = [
            _to_matrix(batch[name]) for name in summary_columns(segment_lengths)
        ]
        return cls(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("vec_id", "label")
            ),
            components,
            np.linalg.norm(components, axis=1),
            list(zip(summaries[::2], summaries[1::2])),
        )


class ScoreRangeSearch:
    """Find the top ``k`` rows of a chunk within each of an anchor's score ``windows``.

    A window is a struct of ``lowest`` and ``highest`` scores and is returned with its matches.
    ``n_open`` counts the candidate pairs entering each level; its last entry counts scored pairs.
    """

    def __init__(
        self,
        chunk: pa.Table,
        k: int,
        eligible: PairFilter,
        segment_lengths: Sequence[int],
    ) -> None:
        self.k = k
        self.eligible = eligible
        self.segment_lengths = segment_lengths
        self.n_open = np.zeros(len(segment_lengths) + 1, np.int64)
        [batch] = chunk.sort_by("vec_id").combine_chunks().to_batches()
        self.ids = batch["vec_id"]
        self.tiles = {}
        start = 0
        while start < len(batch):
            size = min(max(start, FIRST_TILE_ROWS), LARGEST_TILE_ROWS)
            self.tiles[start] = Vectors.of(batch.slice(start, size), segment_lengths)
            start += size

    def __call__(self, block: pa.RecordBatch) -> list:
        anchors = Vectors.of(block, self.segment_lengths)
        windows = block["windows"].flatten()
        n_windows = block["windows"].value_lengths().to_numpy()
        offsets = np.cumsum(n_windows) - n_windows
        window_max = windows.field("highest").to_numpy()
        max_scores = np.maximum.reduceat(window_max, offsets)
        top_k = TopKTracker(windows.field("lowest").to_numpy(), self.k)
        for start, tile in self.tiles.items():
            min_scores = np.minimum.reduceat(top_k.floors, offsets)
            anchor_idx, row_idx = np.nonzero(
                self._not_excluded(anchors, tile, min_scores, max_scores)
            )
            scores = _compute_exact_scores(anchors, tile, anchor_idx, row_idx)
            in_range = np.flatnonzero(
                (min_scores[anchor_idx] <= scores) & (scores <= max_scores[anchor_idx])
            )
            window_idx = concat_ranges(
                offsets[anchor_idx[in_range]], n_windows[anchor_idx[in_range]]
            )
            pairs = np.repeat(in_range, n_windows[anchor_idx[in_range]])
            within_max = scores[pairs] <= window_max[window_idx]
            top_k.offer(
                window_idx[within_max],
                scores[pairs[within_max]],
                start + row_idx[pairs[within_max]],
            )
        match_anchor_idx = np.repeat(np.arange(len(block)), n_windows)[top_k.contests]
        matches = windows.take(top_k.contests), self.ids.take(top_k.ranks), top_k.scores
        return [block["anchor"].take(match_anchor_idx), *matches]

    def _not_excluded(
        self,
        anchors: Vectors,
        tile: Vectors,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of eligible pairs whose bounds overlap the score range at every level."""
        tolerance = _ROUNDING_TOLERANCE * anchors.norms * tile.norms.max()
        low = min_scores - tolerance
        high = max_scores + tolerance
        is_candidate = self.eligible(anchors, tile)
        for level, (anchor_stats, tile_stats) in enumerate(
            zip(anchors.levels, tile.levels)
        ):
            self.n_open[level] += (n_candidates := np.count_nonzero(is_candidate))
            means, deviations = map(_truncate_to_common_width, anchor_stats, tile_stats)
            if n_candidates > SPARSE_SHARE * is_candidate.size:
                centre, radius = (left @ right.T for left, right in (means, deviations))
                is_candidate &= (centre + radius >= low[:, None]) & (
                    centre - radius <= high[:, None]
                )
            else:
                anchor_idx, row_idx = np.nonzero(is_candidate)
                centre, radius = (
                    _compute_inner_products(*operands, anchor_idx, row_idx)
                    for operands in (means, deviations)
                )
                overlaps = (centre + radius >= low[anchor_idx]) & (
                    centre - radius <= high[anchor_idx]
                )
                is_candidate[anchor_idx, row_idx] = overlaps
        self.n_open[-1] += np.count_nonzero(is_candidate)
        return is_candidate


def _compute_exact_scores(
    anchors: Vectors, tile: Vectors, anchor_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute the given pairs' inner products, returning ``SCORE_LIMIT`` for any out of range."""
    operands = _truncate_to_common_width(anchors.components, tile.components)

    def compute_as(dtype: type) -> np.ndarray:
        return _compute_inner_products(
            *(operand.astype(dtype) for operand in operands), anchor_idx, row_idx
        )

    if anchors.norms.max() * tile.norms.max() < _FLOAT32_EXACT_LIMIT:
        return compute_as(np.float32).astype(np.int64)
    return np.where(
        abs(compute_as(np.float64)) < SCORE_LIMIT, compute_as(np.int64), SCORE_LIMIT
    )


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_idx[i]] @ right[right_idx[i]]`` for each ``i`` in cache-sized batches."""
    products = np.empty(len(left_idx), left.dtype)
    for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_idx[batch], 0), right.take(right_idx[batch], 0)
        )
    return products


def _truncate_to_common_width(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate both matrices to the narrower width, since missing columns are treated as zeros."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width], right[:, :width]


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), sizes.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix
