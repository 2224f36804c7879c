"""A bit-sliced Bloom filter signature index, organized in blocks of documents.

A document's signature is a Bloom filter of its terms. Each block stores its signatures transposed:
a *bit slice* is the bitmap of documents that have a given signature bit set, so ANDing a term's
slices yields the candidate documents for the whole block. False positives are possible, but false
negatives are not. As in Goodwin et al., "BitFunnel: Revisiting Signatures for Search" (2017),
documents are grouped by length so that one signature width suits the whole block.

A term is inserted once for each threshold in ``COUNT_LEVELS`` that its frequency reaches. The
slices therefore also give an upper bound on term frequency, which makes score bounds much tighter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.types import ArrayType, StructField, StructType

from caseloom.llm.block_search import write_wide_rows
from caseloom.llm.texts import slices, text_or_empty, to_utf8_bytes
from caseloom.llm.words import (
    TokenizedTexts,
    to_list_array,
    iter_word_segments,
    combine_hashes,
)

COUNT_LEVELS = (1, 2, 3, 5, 9, 17)
PROBES = 4
BITS_PER_POSTING = 16
# The longest text in a block determines the width of all its signatures, so cap the padded size
# (number of texts times the longest length). Only a single-text block may exceed this limit.
PADDED_BYTES = 4 << 20

# ``terms`` is the block's vocabulary and ``n_holders`` is each term's document frequency within it.
# ``term_nos`` and ``counts`` store the postings in document order, ``n_distinct`` per document.
_BLOCK_SCHEMA = (
    "n_terms array<bigint>, terms array<binary>, n_holders array<int>, slices binary, "
    "n_distinct binary, term_nos binary, counts binary"
)


def build_index(
    docs: DataFrame, output_dir: str, bits_per_posting: float = BITS_PER_POSTING
) -> DataFrame:
    """Write the index of ``docs`` to a new directory and return the blocks read back from it.

    No shuffle is needed. Blocks are independent, so the union of two indexes is an index of both
    corpora. Lowering ``bits_per_posting`` slows down searches but never changes their results.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    doc_ids_field = StructField("doc_ids", ArrayType(texts.schema[0].dataType))
    schema = StructType([doc_ids_field, *StructType.fromDDL(_BLOCK_SCHEMA)])

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_docs in _split_by_text_length(batch):
                columns = _block(to_utf8_bytes(block_docs["text"]), bits_per_posting)
                yield pa.record_batch(
                    [_to_single_list_array(block_docs["doc_id"]), *columns],
                    schema.names,
                )

    blocks = texts.sortWithinPartitions(octet_length("text")).mapInArrow(
        build_blocks, schema
    )
    return write_wide_rows(blocks, output_dir)


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return the hash used to derive each term's bit slice indices."""
    return TokenizedTexts([b" ".join(to_utf8_bytes(terms))]).hashes()


class IndexBlock:
    """A block of documents, stored as one row of the index."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self._row = row
        self.n_terms = row["n_terms"].flatten().to_numpy()
        self._slices = self._numbers("slices", np.uint8).reshape(-1, -(-len(self) // 8))

    def __len__(self) -> int:
        return len(self.n_terms)

    def may_hold(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each frequency level, yield candidate term indices and their 0/1 document masks."""
        candidates = np.arange(len(hashes))
        bitmaps = np.uint8(0xFF)
        for level in range(len(COUNT_LEVELS)):
            for slice_indices in _iter_slice_indices(
                hashes[candidates], level, len(self._slices)
            ):
                bitmaps = bitmaps & self._slices[slice_indices]
            has_match = bitmaps.any(axis=1)
            candidates = candidates[has_match]
            bitmaps = bitmaps[has_match]
            yield candidates, np.unpackbits(bitmaps, axis=1, count=len(self))

    def term_numbers(self, terms: pa.Array) -> np.ndarray:
        """Map distinct ``terms`` to block-local term ids, or -1 for terms not in the block."""
        positions = (
            pc.index_in(self._row["terms"].flatten(), terms).fill_null(-1).to_numpy()
        )
        term_ids = np.full(len(terms), -1)
        term_ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        return term_ids

    def occurrences(self, doc_indices: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return the exact frequency of term ``term_ids[i]`` in document ``doc_indices[i]``."""
        lookup_keys = doc_indices << 32 | term_ids
        positions = np.searchsorted(self._entries, lookup_keys).clip(
            max=len(self._entries) - 1
        )
        counts = self._numbers("counts", np.int32)[positions].astype(np.int64)
        return np.where(self._entries[positions] == lookup_keys, counts, 0)

    @cached_property
    def _entries(self) -> np.ndarray:
        doc_indices = np.repeat(
            np.arange(len(self)), self._numbers("n_distinct", np.int32)
        )
        return doc_indices << 32 | self._numbers("term_nos", np.int32)

    def _numbers(self, column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(self._row[column][0].as_buffer(), dtype)


def _split_by_text_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into blocks. Rows must already be sorted by ``text`` length."""
    for remaining in slices(batch, batch["text"]):
        while len(remaining):
            padded_sizes = pc.binary_length(remaining["text"]).to_numpy() * np.arange(
                1, len(remaining) + 1
            )
            n_rows = max(int(padded_sizes.searchsorted(PADDED_BYTES, "right")), 1)
            yield remaining.slice(0, n_rows)
            remaining = remaining.slice(n_rows)


def _count_term_frequencies(
    texts: Sequence[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, sorted postings (``doc_index << 32 | term_id``) and their counts."""

    def count_segment_terms(
        words: TokenizedTexts,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        encoded = words.strings().dictionary_encode()
        doc_prefixes = np.repeat(np.arange(len(texts)) << 32, words.counts)
        return encoded.dictionary, *np.unique(
            doc_prefixes | encoded.indices.to_numpy(), return_counts=True
        )

    terms, postings, counts = zip(*map(count_segment_terms, iter_word_segments(texts)))
    if len(terms) == 1:
        return terms[0], postings[0], counts[0]
    # Multiple segments always come from a single text, so the postings are just the term ids.
    merged = pa.concat_arrays(terms).dictionary_encode()
    totals = np.bincount(merged.indices.to_numpy(), np.concatenate(counts)).astype(
        np.int64
    )
    return merged.dictionary, np.arange(len(totals)), totals


def _block(texts: Sequence[bytes], bits_per_posting: float) -> list[pa.Array]:
    """Build one index block from ``texts`` as single-row columns matching ``_BLOCK_SCHEMA``."""
    terms, postings, counts = _count_term_frequencies(texts)
    doc_indices = postings >> 32
    term_ids = postings.astype(np.int32)
    n_terms = np.bincount(doc_indices, counts, len(texts)).astype(np.int64)
    n_distinct = np.bincount(doc_indices, minlength=len(texts))

    hashes = hash_terms(terms)[term_ids]
    n_entries = np.bincount(
        doc_indices, np.searchsorted(COUNT_LEVELS, counts, "right"), len(texts)
    )
    bits = np.zeros((int(bits_per_posting * n_entries.max()) + 1, len(texts)), bool)
    for level, min_count in enumerate(COUNT_LEVELS):
        meets_threshold = counts >= min_count
        for slice_indices in _iter_slice_indices(
            hashes[meets_threshold], level, len(bits)
        ):
            bits[slice_indices, doc_indices[meets_threshold]] = True

    return [
        _to_single_list_array(n_terms),
        _to_single_list_array(terms.cast(pa.binary())),
        _to_single_list_array(np.bincount(term_ids).astype(np.int32)),
        pa.array([np.packbits(bits, axis=1).tobytes()]),
        *(
            pa.array([values.astype(np.int32).tobytes()])
            for values in (n_distinct, term_ids, counts)
        ),
    ]


def _iter_slice_indices(
    hashes: np.ndarray, level: int, n_slices: int
) -> Iterator[np.ndarray]:
    """Yield each term's slice index per probe, by double hashing (Kirsch and Mitzenmacher, 2006)."""
    strides = combine_hashes(hashes)
    for probe in range(level * PROBES, (level + 1) * PROBES):
        probe_hashes = hashes + np.uint64(probe) * strides >> np.uint64(32)
        yield (probe_hashes * np.uint64(n_slices) >> np.uint64(32)).view(np.int64)


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([len(values)]))
