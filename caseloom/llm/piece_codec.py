"""SentencePiece BPE encoding with a priority queue of adjacent pairs, and the matching decoding.

A text starts as single characters. Adjacent pairs that form a piece are queued by the piece's
score, with ties broken from left to right. The best pair is merged and the resulting pairs are
queued until the queue is empty. Unknown characters fall back to byte pieces.

A merge cannot span two bytes that are never adjacent in any piece. Each batch is split at these
boundaries into segments (roughly words), and each distinct segment is merged only once. Every batch
is then validated against the sentencepiece library.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from caseloom.llm.piece_model import SPACE_MARKER, build_continuation_model, load_model
from caseloom.llm.texts import ID_COLUMNS, map_slices, text_or_empty

# Segments with at most this many pairs share one array-backed queue and are merged in a vectorised
# loop. Longer segments use a heap. Both produce the same merge order.
ARRAY_AGENDA_PAIRS = 48
# Encoding uses up to 250 times a text's size in memory, so very long texts are processed in chunks.
STRETCH_CHARS = 1 << 18
OVERLAP_PIECES = 8

_NO_SYMBOL = -1
_NO_RANK = 1 << 30


class MergeEncoder:
    """BPE encoder that stores a vocabulary's merges as lookup tables over piece ids."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.model = model
        self.continuing = build_continuation_model(model)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        characters = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        scores = np.array([model.get_score(piece_id) for piece_id in merges.values()])
        # A failed lookup returns index -1, so each table ends with a sentinel value.
        self.characters = pd.Index(characters)
        self.character_ids = np.array([*characters.values(), _NO_SYMBOL])
        self.pairs = pd.Index(merges)
        self.products = np.array([*merges.values(), _NO_SYMBOL])
        self.ranks = np.append(np.unique(-scores, return_inverse=True)[1], _NO_RANK)
        self.merges = dict(zip(merges, zip(self.ranks.tolist(), merges.values())))
        self.byte_ids = _get_byte_piece_ids(model)
        # A character encoded as byte pieces is counted once, at its leading byte.
        self.n_chars = np.ones(model.vocab_size(), np.int64)
        self.n_chars[list(vocab.values())] = list(map(len, vocab))
        self.n_chars[self.byte_ids[0x80:0xC0]] = 0

        vocab_bytes = np.frombuffer(
            b"\xff".join(text.encode() for text in vocab), np.uint8
        )
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self.may_cut[:, 0x80:0xC0] = False

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the piece ids of each text, raising if they differ from the library's."""
        first_chunk_ids = self._checked(
            [text[:STRETCH_CHARS] for text in texts], self.model
        )
        return [
            self._continued(text, ids) if len(text) > STRETCH_CHARS else ids
            for text, ids in zip(texts, first_chunk_ids)
        ]

    def _continued(self, text: str, first_ids: np.ndarray) -> np.ndarray:
        """Return all piece ids of a long text, given the ids of its first chunk.

        The text may have no segment boundaries. Each subsequent chunk starts at one of the last
        encoded pieces. If its encoding begins with that same piece, the two sequences are spliced
        there (see ``token_counts`` for the proof). Otherwise it is retried with twice the overlap.
        """
        ids = array("i", first_ids.tobytes())
        consumed = STRETCH_CHARS
        overlap = OVERLAP_PIECES
        while consumed < len(text):
            splice_idx = max(len(ids) - overlap, 0)
            while splice_idx and not self.n_chars[ids[splice_idx]]:
                splice_idx -= 1
            start = (
                consumed - int(self.n_chars[ids[splice_idx:]].sum())
                if splice_idx
                else 0
            )
            chunk = text[start : consumed + STRETCH_CHARS]
            [chunk_ids] = self._checked(
                [chunk], self.continuing if splice_idx else self.model
            )
            if splice_idx and chunk_ids[0] != ids[splice_idx]:
                overlap *= 2
            else:
                ids[splice_idx:] = array("i", chunk_ids.tobytes())
                consumed = consumed + STRETCH_CHARS
                overlap = OVERLAP_PIECES
        return np.frombuffer(ids, np.int32)

    def _checked(
        self, texts: list[str], reference: SentencePieceProcessor
    ) -> list[np.ndarray]:
        prefix = reference.normalize("a").removesuffix("a")
        encoded = self._encode_spelled(
            [_piece_to_bytes(text and prefix + text) for text in texts]
        )
        reference_ids = reference.encode_as_numpy(texts, num_threads=1)
        for text, ids, expected in zip(texts, encoded, reference_ids, strict=True):
            if not np.array_equal(ids, expected):
                raise ValueError(
                    f"the library encodes {len(text)} characters differently"
                )
        return encoded

    def _encode_spelled(self, utf8_texts: list[bytes]) -> list[np.ndarray]:
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        ).dictionary_encode()
        pieces = self._merge_segments(segments.dictionary.cast(pa.string())).take(
            segments.indices
        )
        split_indices = pieces.offsets.to_numpy()[
            np.searchsorted(offsets, text_offsets[1:-1])
        ]
        return np.split(pieces.values.to_numpy(), split_indices)

    def _merge_segments(self, segments: pa.Array) -> pa.LargeListArray:
        symbols, offsets = self._first_symbols(segments)
        # Sentinels around each segment prevent merges across segment boundaries.
        symbols = np.insert(symbols, offsets, _NO_SYMBOL)
        sentinels = offsets + np.arange(len(offsets))
        spans = np.column_stack([sentinels[:-1] + 1, sentinels[1:]])
        is_long = np.diff(offsets) > ARRAY_AGENDA_PAIRS + 1
        self._merge_in_step(symbols, spans[~is_long])
        for start, end in spans[is_long].tolist():
            symbols[start:end] = _merge_by_heap(
                symbols[start:end].tolist(), self.merges
            )
        remaining = np.flatnonzero(symbols != _NO_SYMBOL)
        ids = symbols[remaining].astype(np.int32)
        return pa.LargeListArray.from_arrays(np.searchsorted(remaining, sentinels), ids)

    def _first_symbols(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per character, or per byte if unknown) and segment offsets."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(segments)], segments), ""
        )
        code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<u4")
        symbols = self.character_ids[
            self.characters.get_indexer(code_points.astype(np.int64))
        ]
        unknown = code_points[symbols == _NO_SYMBOL]
        widths = np.ones(len(code_points), np.int64)
        widths[symbols == _NO_SYMBOL] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown, "right"
        )
        symbols = np.repeat(symbols, widths)
        fallback_bytes = unknown.tobytes().decode("utf-32-le").encode()
        symbols[symbols == _NO_SYMBOL] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        ends = np.cumsum(widths)[np.cumsum(pc.utf8_length(segments).to_numpy()) - 1]
        return symbols, np.append(0, ends)

    def _merge_in_step(self, symbols: np.ndarray, spans: np.ndarray) -> None:
        """Merge many segments in place, applying the best merge of each segment per iteration.

        A queue entry is stored at the position of its pair's left symbol. It packs the rank into
        the high 32 bits and that position into the low 32 bits.
        """
        positions = np.arange(len(symbols))
        prev_pos, next_pos = positions - 1, positions + 1
        queue = np.full(len(symbols), _NO_RANK << 32)
        merged_ids = np.empty_like(symbols)
        changed = positions[:-1]
        while len(spans):
            pairs = self.pairs.get_indexer(
                symbols[changed] << 32 | symbols[next_pos[changed]]
            )
            queue[changed] = self.ranks[pairs] << 32 | changed
            merged_ids[changed] = self.products[pairs]
            best = np.minimum.reduceat(queue, spans.ravel())[::2]
            has_merge = best < _NO_RANK << 32
            spans = spans[has_merge]
            left = best[has_merge] & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right], queue[right] = (
                merged_ids[left],
                _NO_SYMBOL,
                _NO_RANK << 32,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left])


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    add_bos: bool = False,
    add_eos: bool = True,
    decode: bool = False,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Encode each row's text as piece ``ids``; with ``decode``, also add the ``decoded`` text.

    Null or empty text yields only the requested BOS and EOS ids. The job fails if any text's ids
    differ from the library's, so incorrect ids are never written. No shuffle is required.

    Each row is encoded independently and in full, even if its id is null or duplicated. Empty input
    returns no rows. Other columns are ignored unless listed in ``carry``.
    """
    encoder = MergeEncoder(load_model(model_path))
    decoder = _build_decoder(encoder.model)
    bos_ids = np.array([encoder.model.bos_id()] * add_bos, np.int32)
    eos_ids = np.array([encoder.model.eos_id()] * add_eos, np.int32)

    def encode_batch(texts: pa.Array) -> list:
        encoded = encoder.encode(texts.to_pylist())
        rows = [np.concatenate([bos_ids, ids, eos_ids]) for ids in encoded]
        return [rows, map(decoder, rows)] if decode else [rows]

    output_schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_slices(docs, [text_or_empty()], encode_batch, output_schema, carry)


def decode_pieces(
    encoded_df: DataFrame,
    model_path: str | None = None,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``. Null arrays and null ids contribute no text."""
    decoder = _build_decoder(load_model(model_path))

    def decode_batch(rows: pa.ListArray) -> list:
        return [[decoder(row.values.to_numpy()) for row in rows]]

    ids = coalesce(array_compact("ids"), F.array()).cast("array<int>")
    return map_slices(encoded_df, [ids], decode_batch, "decoded string", carry)


def _get_byte_piece_ids(model: SentencePieceProcessor) -> np.ndarray:
    return np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])


def _piece_to_bytes(text: str) -> bytes:
    return text.replace(SPACE_MARKER, " ").encode()


def _build_decoder(model: SentencePieceProcessor) -> Callable[[np.ndarray], str]:
    """Build a decoder that calls the library in chunks without splitting a character's bytes."""
    continuation_model = build_continuation_model(model)
    continuation_byte_ids = set(_get_byte_piece_ids(model)[0x80:0xC0].tolist())

    def decode(ids: np.ndarray) -> str:
        parts, start, processor = [], 0, model
        while start < len(ids):
            end = start + STRETCH_CHARS
            while end < len(ids) and (
                ids[end] in continuation_byte_ids or model.is_control(int(ids[end - 1]))
            ):
                end += 1
            parts.append(processor.decode(ids[start:end]))
            start, processor = end, continuation_model
        return "".join(parts)

    return decode


def _merge_by_heap(segment: list[int], merges: dict[int, tuple[int, int]]) -> list[int]:
    """Merge one long segment using a heap. An entry is stale once either of its symbols changes."""
    symbols = [_NO_SYMBOL, *segment, _NO_SYMBOL]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(left: int) -> None:
        if (pair := symbols[left] << 32 | symbols[next_pos[left]]) in merges:
            heapq.heappush(heap, (merges[pair][0], left, pair))

    for position in range(1, len(segment)):
        push_candidate(position)
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = next_pos[left]
        if pair == symbols[left] << 32 | symbols[right]:
            symbols[left], symbols[right] = merges[pair][1], _NO_SYMBOL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left])
            push_candidate(left)
    return symbols[1:-1]
