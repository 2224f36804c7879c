"""Word-level multi-pattern search (Wu and Manber, 1994), implemented with flat arrays.

The patterns are the word n-grams of the indexed items. The last few words in the search window
form a block. A shift table gives the distance the window can advance before a pattern containing
that block could end. When the shift is zero, the block hash selects a bucket of patterns, the
prefix hash narrows the candidates, and an exact comparison verifies the match.

Each pattern is packed into a 64-bit integer: block hash, prefix hash, and byte offset in the
items' text. Sorting these integers groups the patterns into buckets.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from caseloom.llm.texts import to_utf8_bytes
from caseloom.llm.words import TokenizedTexts, combine_hashes, concat_ranges

# Words per lane in the vectorized scan. Each lane has its own search window; all advance together.
LANE_WORDS = 128

# ``openings`` holds each item's leading blocks, which end none of its patterns, with their shifts.
INDEX_SHARD_SCHEMA = (
    "text binary, item_starts array<bigint>, item_ids array<string>, "
    "lengths array<struct<n_words: bigint, patterns: binary, openings: binary>>"
)

_BLOCK_BITS = 26
_PREFIX_BITS = 10
_PLACE_BITS = 28
_POSITION_MASK = np.uint64((1 << _PLACE_BITS) - 1)
_BLOCK_BIT_OFFSET = np.uint64(_PREFIX_BITS + _PLACE_BITS)
_PATTERNS_PER_BATCH = 1 << 20


def build_index_shard(texts: pa.Array, item_ids: pa.Array, window_words: int) -> dict:
    """Build an ``INDEX_SHARD_SCHEMA`` record. An item shorter than the window is one pattern."""
    words = TokenizedTexts(to_utf8_bytes(texts))
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
    if offsets[-1] > _POSITION_MASK:
        raise ValueError(f"an item may have at most {_POSITION_MASK} bytes")
    length_groups = []
    pattern_lengths = np.minimum(words.counts, window_words)
    for n_words in set(pattern_lengths.tolist()) - {0}:
        starts = words.firsts[:-1][pattern_lengths == n_words]
        counts = words.counts[pattern_lengths == n_words]
        start_indices = concat_ranges(starts, counts - n_words + 1)
        patterns = _compute_bucket_lower_bounds(
            words, start_indices + n_words - 1, n_words
        ) | offsets[start_indices].view(np.uint64)
        shifts = np.tile(np.arange(1, _get_max_shift(n_words)), len(starts))
        end_indices = (
            np.repeat(starts + n_words - 1, _get_max_shift(n_words) - 1) - shifts
        )
        leading_blocks = _block(
            words, end_indices, n_words
        ) << _BLOCK_BIT_OFFSET | shifts.view(np.uint64)
        buffers = {"patterns": patterns.tobytes(), "openings": leading_blocks.tobytes()}
        length_groups.append({"n_words": n_words, **buffers})
    return {
        "text": b" ".join([*words.data.split(), b""]),
        "item_starts": offsets[words.firsts[:-1]],
        "item_ids": item_ids.to_pylist(),
        "lengths": length_groups,
    }


def load_indexes(shards: Iterable[dict], max_bytes: int) -> Iterator[WuManberIndex]:
    """Merge shards into indexes of at most ``max_bytes``. An oversized shard gets its own index."""
    index, index_bytes = WuManberIndex(), 0
    for shard in shards:
        shard_bytes = len(shard["text"]) + sum(
            len(group["patterns"]) for group in shard["lengths"]
        )
        if index_bytes and index_bytes + shard_bytes > min(max_bytes, _POSITION_MASK):
            yield index.sealed(is_last=False)
            index, index_bytes = WuManberIndex(), 0
        index.add(shard)
        index_bytes += shard_bytes
    yield index.sealed(is_last=True)


class WuManberIndex:
    """An index of the items' word n-grams, with one table per pattern length.

    Separate tables keep a very short item from reducing the shift distance for all other items.
    """

    def __init__(self) -> None:
        self._text = bytearray()
        self._item_starts = array("q")
        self._item_ids = []
        self._numbers = defaultdict(lambda: (bytearray(), bytearray()))

    def add(self, shard: dict) -> None:
        """Add one ``INDEX_SHARD_SCHEMA`` record to the index."""
        for n_words, patterns, leading_blocks in (
            group.values() for group in shard["lengths"]
        ):
            rebased_patterns = np.frombuffer(patterns, np.uint64) + np.uint64(
                len(self._text)
            )
            self._numbers[n_words][0].extend(rebased_patterns.tobytes())
            self._numbers[n_words][1].extend(leading_blocks)
        self._item_starts.extend(
            len(self._text) + start for start in shard["item_starts"]
        )
        self._item_ids += shard["item_ids"]
        self._text += shard["text"]

    def sealed(self, is_last: bool) -> WuManberIndex:
        """Build the lookup tables and return this index."""
        self.is_last, self.longest_window = is_last, max(self._numbers, default=1)
        self._tables = [
            _PatternTable(n_words, *buffers)
            for n_words, buffers in self._numbers.items()
        ]
        return self

    def search(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, frozenset[str | None]]]:
        """Yield (first word index, word count, item ids) for every match within a single text."""

        @cache
        def find_matching_items(
            phrase: bytes, table: _PatternTable, low: int, high: int
        ) -> frozenset[str | None]:
            offsets = (table.patterns[low:high] & _POSITION_MASK).tolist()
            match_offsets = [
                offset for offset in offsets if self._text.startswith(phrase, offset)
            ]
            item_indices = (
                np.frombuffer(self._item_starts, np.int64).searchsorted(
                    match_offsets, "right"
                )
                - 1
            )
            return frozenset(self._item_ids[i] for i in item_indices)

        for table in self._tables:
            for first, *bucket_bounds in table.candidates(words):
                if item_ids := find_matching_items(
                    words.phrase(first, table.n_words) + b" ", table, *bucket_bounds
                ):
                    yield first, table.n_words, item_ids


class _PatternTable:
    """The shift table and sorted patterns for one pattern length."""

    def __init__(self, n_words: int, patterns: bytearray, openings: bytearray) -> None:
        self.n_words = n_words
        self.patterns = np.frombuffer(patterns, np.uint64)
        self.patterns.sort()
        leading_blocks = np.frombuffer(openings, np.uint64)
        max_shift = _get_max_shift(n_words)
        n_bits = min(
            (32 * (len(self.patterns) + len(leading_blocks))).bit_length(), _BLOCK_BITS
        )
        self._mask = np.uint64((1 << n_bits) - 1)
        self._shifts = np.full(1 << n_bits, max_shift, np.min_scalar_type(max_shift))
        np.minimum.at(
            self._shifts,
            leading_blocks >> _BLOCK_BIT_OFFSET & self._mask,
            leading_blocks & _POSITION_MASK,
        )
        for start in range(0, len(self.patterns), _PATTERNS_PER_BATCH):
            self._shifts[
                self.patterns[start : start + _PATTERNS_PER_BATCH] >> _BLOCK_BIT_OFFSET
                & self._mask
            ] = 0

    def candidates(self, words: TokenizedTexts) -> list[list[int]]:
        """Return the first word index and bucket bounds of each window that may match a pattern."""
        end_indices = self._stops(words)
        end_indices = end_indices[
            words.owners(end_indices) == words.owners(end_indices - self.n_words + 1)
        ]
        buckets = _compute_bucket_lower_bounds(words, end_indices, self.n_words)
        lows = self.patterns.searchsorted(buckets)
        highs = self.patterns.searchsorted(buckets | _POSITION_MASK, "right")
        return np.column_stack([end_indices - self.n_words + 1, lows, highs])[
            lows < highs
        ].tolist()

    def _stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the word indices where the shift table cannot rule out the end of a pattern."""
        positions = np.arange(self.n_words - 1, len(words), LANE_WORDS)
        lane_ends = np.minimum(positions + LANE_WORDS, len(words))
        candidate_ends = [positions[:0]]
        while len(positions):
            shifts = self._shifts[_block(words, positions, self.n_words) & self._mask]
            candidate_ends.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)


def _get_block_size(n_words: int) -> int:
    return min(3, (n_words + 1) // 2)


def _get_max_shift(n_words: int) -> int:
    return n_words - _get_block_size(n_words) + 1


def _block(words: TokenizedTexts, end_indices: np.ndarray, n_words: int) -> np.ndarray:
    hashes = (
        words.hashes(end_indices - offset) for offset in range(_get_block_size(n_words))
    )
    return combine_hashes(*hashes) >> np.uint64(64 - _BLOCK_BITS)


def _compute_bucket_lower_bounds(
    words: TokenizedTexts, end_indices: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the smallest packed value that a pattern matching each window could have."""
    prefix_hashes = combine_hashes(
        *(
            words.hashes(end_indices - offset)
            for offset in range(_get_block_size(n_words), n_words)
        )
    )
    prefix_bits = (
        prefix_hashes >> np.uint64(64 - _PREFIX_BITS) << np.uint64(_PLACE_BITS)
    )
    return _block(words, end_indices, n_words) << _BLOCK_BIT_OFFSET | prefix_bits
