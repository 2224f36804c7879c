"""Exact token counts for texts of any size, computed from overlapping chunks.

A tokenizer needs many times a text's size in memory, so large texts are encoded in chunks. Tokens
near a chunk boundary may be wrong, so adjacent chunks overlap and are spliced at a token that
appears in both at the same offsets.

The splice is provably exact. With merge-based encoding (BPE), a token sequence is the encoding of
its text if and only if every adjacent pair is the encoding of its own text: the first merge to
cross a token boundary would also cross it if that pair were encoded alone. After splicing at a
shared token, every adjacent pair comes from a single chunk's encoding, so the whole sequence is
correct. If two chunks share no token, the overlap is doubled, extending into earlier chunks if
necessary.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from caseloom.llm.piece_model import build_continuation_model, load_model
from caseloom.llm.texts import ID_COLUMNS, map_slices, text_or_empty

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 64


class Chunk(NamedTuple):
    """The character range ``[begin, end)``, whose tokens are counted from offset ``splice``."""

    begin: int
    end: int
    splice: int = 0
    tokens_before: int = 0


class ChunkedCounter:
    """Counts tokens while encoding only one chunk and its overlap at a time."""

    def __init__(
        self, model: SentencePieceProcessor, chunk_chars: int, overlap_chars: int
    ) -> None:
        if min(chunk_chars, overlap_chars) < 1:
            raise ValueError("chunks and overlaps need at least one character")
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self.opening = model
        self.continuing = build_continuation_model(model)

    def count(self, text: str) -> int:
        """Return the number of tokens that encoding the whole text would produce."""
        if len(text) <= self.chunk_chars:
            return len(self.opening.encode_as_numpy(text))
        chunks = [Chunk(0, self.chunk_chars)]
        tokens = self.offsets(text, 0, self.chunk_chars)
        while chunks[-1].end < len(text):
            tokens = self._append_chunk(text, chunks, tokens)
        return _count_tokens_up_to(len(text), chunks[-1], tokens)

    def offsets(self, text: str, begin: int, end: int) -> np.ndarray:
        """Encode one chunk and return each token's (start, end) offsets in ``text``."""
        model = self.continuing if begin else self.opening
        return (
            np.array(model.encode_as_offset_mapping(text[begin:end])["offsets"]) + begin
        )

    def _append_chunk(
        self, text: str, chunks: list[Chunk], left: np.ndarray
    ) -> np.ndarray:
        """Splice on the next chunk and return its token offsets; ``left`` holds the last chunk's."""
        end = min(chunks[-1].end + self.chunk_chars, len(text))
        overlap = self.overlap_chars
        while True:
            last_chunk = chunks[-1]
            # Start at a token boundary to keep both chunks aligned in a long run of one character.
            begin = int(
                left[left[:, 0] <= last_chunk.end - overlap, 0].max(
                    initial=last_chunk.begin
                )
            )
            right = self.offsets(text, begin, end)
            if begin == 0:
                chunks[:] = [Chunk(0, end)]
                return right
            splice = _shared_token(
                left[left[:, 0] >= max(begin, last_chunk.splice)], right
            )
            if splice is not None:
                chunks.append(
                    Chunk(
                        begin,
                        end,
                        splice,
                        _count_tokens_up_to(splice, last_chunk, left),
                    )
                )
                return right
            if begin == last_chunk.begin:
                chunks.pop()
                left = self.offsets(text, chunks[-1].begin, chunks[-1].end)
            overlap *= 2


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return each row's UTF-8 size ``n_bytes`` and ``n_tokens``, excluding BOS and EOS tokens.

    Both are zero for null or empty text. Chunk and overlap sizes never affect the counts. Rows are
    processed independently, so no shuffle is needed.

    Ids may be null or duplicated. Empty input returns no rows, and other columns are ignored unless
    listed in ``carry``.
    """
    counter = ChunkedCounter(load_model(model_path), chunk_chars, overlap_chars)

    def compute_counts(texts: pa.Array) -> list:
        return [
            pc.binary_length(texts),
            [counter.count(text) for text in texts.to_pylist()],
        ]

    return map_slices(
        docs,
        [text_or_empty()],
        compute_counts,
        "n_bytes bigint, n_tokens bigint",
        carry,
    )


def _shared_token(left: np.ndarray, right: np.ndarray) -> int | None:
    """Return the start offset of the first token shared by both chunks, or None.

    Empty spans, which belong to a character's leading byte tokens, are skipped.
    """
    right_spans = set(map(tuple, right[right[:, 1] <= left[-1, 1]].tolist()))
    shared_starts = (
        start
        for start, end in left.tolist()
        if start < end and (start, end) in right_spans
    )
    return next(shared_starts, None)


def _count_tokens_up_to(offset: int, chunk: Chunk, tokens: np.ndarray) -> int:
    start, stop = np.searchsorted(tokens[:, 0], [chunk.splice, offset])
    return chunk.tokens_before + int(stop - start)
