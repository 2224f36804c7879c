"""Approximate matching of word sequences by edit distance.

Distances use the bit-parallel method of Myers, "A Fast Bit-Vector Algorithm for Approximate
String Matching Based on Dynamic Programming" (1999), which encodes each column of the edit
distance matrix as two integers.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


def iter_edit_distances(
    pattern: Sequence[Hashable], text: Iterable[Hashable], anchored: bool = False
) -> Iterator[int]:
    """For each word, yield the minimum edit distance between ``pattern`` and a span ending there.

    The span may start anywhere, unless it is ``anchored`` to the start of the text.
    """
    match_masks: dict[Hashable, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        match_masks[word] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    for word in text:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def occurrences(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, edits)`` for spans within ``max_edits`` of ``pattern``, best first.

    For each end position, the shortest span with the fewest edits is used. An inexact match is
    skipped if it overlaps a better one, or an equally good one that ends earlier. Exact matches
    are always yielded.
    """
    ends_by_edits = [array("i") for _ in range(max_edits + 1)]
    for end, edits in enumerate(iter_edit_distances(pattern, text), start=1):
        if edits <= max_edits:
            ends_by_edits[edits].append(end)
    covered = bytearray(len(text))
    for edits, end in (
        (edits, end) for edits, ends in enumerate(ends_by_edits) for end in ends
    ):
        start = end - len(pattern) + edits
        if edits and not any(covered[start:end]):
            reversed_prefix = (text[i] for i in reversed(range(end)))
            distances_by_length = enumerate(
                iter_edit_distances(pattern[::-1], reversed_prefix, anchored=True),
                start=1,
            )
            start = end - next(
                length for length, distance in distances_by_length if distance == edits
            )
        if not edits or not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            yield start, end, edits
