"""Vectorized tokenization using offsets into one buffer, avoiding a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

STRETCH_BYTES = 1 << 20

# A *term* is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
_TERM_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
TERM_TRANSLATION_TABLE = bytes(
    byte if byte in _TERM_BYTES else ord(" ") for byte in range(256)
).lower()

# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine unsigned integer arrays element-wise into 64-bit hashes."""
    state = _HASH_MULTIPLIER
    for values in arrays:
        state = (state ^ values) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin rolling hash of each window of ``length`` consecutive hashes."""
    window_hashes = hashes
    for offset in range(1, length):
        window_hashes = window_hashes[:-1] * _HASH_MULTIPLIER + hashes[offset:]
    return window_hashes


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


class TokenizedTexts:
    """A batch of texts split into words, after ``table`` translates every separator to a space.

    Word indices run across all texts; text ``i`` starts at index ``firsts[i]``. For a segment of a
    longer text, ``n_before`` is the number of words preceding it, and its first ``n_repeated``
    words overlap with the previous segment.
    """

    def __init__(
        self, texts: Sequence[bytes], table: bytes = TERM_TRANSLATION_TABLE
    ) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.n_before = self.n_repeated = 0

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash the full contents of each given word, eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        starts = self.starts[word_indices]
        ends = self.ends[word_indices]
        lengths = ends - starts
        masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        heads = uint64_view[starts] & masks
        tails = uint64_view[np.maximum(starts, ends - 8)] & masks
        if len(long_indices := np.flatnonzero(lengths > 16)):
            n_middle_chunks = (lengths[long_indices] - 9) // 8
            chunk_indices = concat_ranges(np.ones_like(long_indices), n_middle_chunks)
            middle_chunks = uint64_view[
                np.repeat(starts[long_indices], n_middle_chunks) + 8 * chunk_indices
            ]
            chunk_hashes = combine_hashes(middle_chunks, chunk_indices.view(np.uint64))
            heads[long_indices] ^= np.add.reduceat(
                chunk_hashes, np.cumsum(n_middle_chunks) - n_middle_chunks
            )
        return combine_hashes(heads, lengths.view(np.uint64), tails)

    def strings(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def phrase(self, first: int, n_words: int) -> bytes:
        """Return ``n_words`` consecutive words from index ``first``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[first] : self.ends[first + n_words - 1]].split()
        )


def iter_word_segments(
    texts: Sequence[bytes], table: bytes = TERM_TRANSLATION_TABLE, overlap: int = 0
) -> Iterator[TokenizedTexts]:
    """Tokenize a batch of texts in segments to keep array sizes bounded.

    Assumes that a long text is always alone in its batch. Such a text is split into segments, each
    starting with the last ``overlap`` words of the previous one.
    """
    if len(texts) != 1:
        yield TokenizedTexts(texts, table)
        return
    text = texts[0].translate(table)
    start = 0
    end = 0
    n_before = 0
    n_repeated = 0
    while end >= 0:
        end = text.find(b" ", end + STRETCH_BYTES)
        words = TokenizedTexts([text[start : end if end >= 0 else None]], table)
        words.n_before, words.n_repeated = n_before, n_repeated
        yield words
        n_repeated = min(overlap, len(words))
        n_before += len(words) - n_repeated
        start = start + int(words.starts[-n_repeated]) - 1 if n_repeated else end
