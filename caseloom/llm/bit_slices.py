"""Hamming-distance search on bit planes, comparing 64 fingerprints per machine word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from caseloom.llm.words import concat_ranges

PROBE_BATCH_SIZE = 4096

_ALL_BITS_MASK = np.uint64(2**64 - 1)
_LOW_LANE_MASKS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so ``planes[b, k]`` holds bit ``b`` of the ``k``-th block of 64."""
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % 64, np.uint64)]
    )
    bit_rows = np.ascontiguousarray(unpack_bits(padded).T)
    return np.packbits(bit_rows, axis=1, bitorder="little").view(np.uint64)


def find_hamming_neighbours(
    probes: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probe and target indices for pairs within Hamming distance ``radius``.

    Probe ``i`` is compared with ``targets[starts[i]:ends[i]]``.
    """
    planes = to_bit_planes(targets)
    for batch_start in range(0, len(probes), PROBE_BATCH_SIZE):
        batch_idx = np.arange(
            batch_start, min(batch_start + PROBE_BATCH_SIZE, len(probes))
        )
        n_blocks = (ends[batch_idx] + 63) // 64 - starts[batch_idx] // 64
        probe_idx, block_idx = np.repeat(batch_idx, n_blocks), concat_ranges(
            starts[batch_idx] // 64, n_blocks
        )
        lane_start, lane_end = (
            np.clip(bounds[probe_idx] - 64 * block_idx, 0, 64)
            for bounds in (starts, ends)
        )
        out_of_range_mask = _LOW_LANE_MASKS[lane_start] | ~_LOW_LANE_MASKS[lane_end]
        pair_idx, match_mask = _compare_blocks(
            probes[probe_idx], planes, block_idx, out_of_range_mask, radius
        )
        match_idx, lane = np.nonzero(unpack_bits(match_mask))
        yield probe_idx[pair_idx[match_idx]], 64 * block_idx[pair_idx[match_idx]] + lane


def _compare_blocks(
    probes: np.ndarray,
    planes: np.ndarray,
    block_idx: np.ndarray,
    rejected_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with one block; return the indices and lane masks of pairs with matches.

    A pair's 64 distances are held in a bit-sliced counter with one word per binary digit. It is
    initialized to overflow exactly when a distance exceeds the radius. A carry-save adder consumes
    two planes per step, and a pair is pruned once all its lanes have overflowed.
    """
    n_bits = max(radius.bit_length(), 1)
    initial_count = (1 << n_bits) - 1 - radius
    counter = [
        np.full(len(probes), _ALL_BITS_MASK * np.uint64(initial_count >> i & 1))
        for i in range(n_bits)
    ]
    pair_idx = np.arange(len(probes))
    for bit in range(0, 64, 2):
        a, b = (
            planes[i, block_idx] ^ _ALL_BITS_MASK * (probes >> np.uint64(i) & 1)
            for i in (bit, bit + 1)
        )
        half_sum = a ^ b
        counter[0], carry = counter[0] ^ half_sum, (a & b) | (counter[0] & half_sum)
        for i in range(1, n_bits):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        rejected_mask = rejected_mask | carry
        is_active = rejected_mask != _ALL_BITS_MASK
        if not is_active.all():
            state = (pair_idx, probes, block_idx, rejected_mask, *counter)
            pair_idx, probes, block_idx, rejected_mask, *counter = (
                values[is_active] for values in state
            )
    return pair_idx, ~rejected_mask
