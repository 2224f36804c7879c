"""Benchmark decontamination using a Wu-Manber search for the word n-grams of benchmark items.

Tasks build the benchmark index in shards and write them to shared storage, so none of it passes
through the driver. The search then runs map-side, in a single pass over the documents and without
a shuffle, regardless of the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseloom.llm.block_search import CHUNK_BYTES, chunks, write_side_table
from caseloom.llm.texts import (
    ID_COLUMNS,
    PACKED_COLUMNS,
    get_passthrough_columns,
    apply_preserving_columns,
    slices,
    text_or_empty,
    to_utf8_bytes,
)
from caseloom.llm.words import to_list_array, iter_word_segments
from caseloom.llm.wu_manber import (
    INDEX_SHARD_SCHEMA,
    WuManberIndex,
    build_index_shard,
    load_indexes,
)

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are matched.
WORDS_PER_HIT = 20
# Per-task memory limit for index text and patterns, enough for about 55 MB of benchmark. A larger
# index is loaded in multiple passes for each chunk of documents.
MAX_INDEX_BYTES = 128 << 20

_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_RESULT_COLUMNS = ("n_words", "hit_words", "item_ids", "contaminated")


class HitCollector:
    """Accumulates benchmark matches for a batch of texts across indexes."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._words = np.zeros(0, np.int64)
        self._items: list[set[frozenset]] = [set() for _ in range(len(texts))]

    def search(self, index: WuManberIndex) -> None:
        """Record the matches from one index. Segments overlap so that each n-gram fits in one."""
        hit_positions = [self._words]
        for words in iter_word_segments(
            to_utf8_bytes(self._texts), overlap=index.longest_window - 1
        ):
            is_hit = np.zeros(len(words), bool)
            for start, n_words, item_ids in index.search(words):
                is_hit[start : start + n_words] = True
                self._items[words.owners(start)].add(item_ids)
            hit_positions.append(words.n_before + np.flatnonzero(is_hit))
            self._firsts = np.append(words.firsts[:-1], words.n_before + len(words))
        self._words = np.unique(np.concatenate(hit_positions))

    def columns(self) -> list[pa.Array]:
        """Return each text's word count, matched word positions and matching item ids."""
        hit_counts = np.diff(self._words.searchsorted(self._firsts))
        positions = (self._words - np.repeat(self._firsts[:-1], hit_counts)).astype(
            np.int32
        )
        item_ids = [sorted(set().union(*id_sets) - {None}) for id_sets in self._items]
        hit_arrays = to_list_array(positions, hit_counts), pa.array(
            item_ids, pa.list_(pa.string())
        )
        return [pa.array(np.diff(self._firsts)), *hit_arrays]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    carry: Sequence[str] = ID_COLUMNS,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Annotate each row with ``n_words``, ``hit_words``, ``item_ids`` and a ``contaminated`` flag.

    Words are runs of ASCII letters, digits and non-ASCII characters; only ASCII letters match
    case-insensitively. ``benchmark`` must have ``item_id`` and ``text``. Items are split into
    n-grams of ``window_words`` words: a shorter item yields one n-gram, and an item without words
    yields none. ``hit_words`` holds the zero-based positions of words covered by a matching n-gram.
    ``item_ids`` holds distinct, sorted strings; an item with a null id still matches but is not
    listed. Texts without words are never flagged, and an empty benchmark flags nothing.

    Each row is searched independently and in full, even if its id is null or duplicated. Empty
    input returns no rows. Other columns are ignored unless listed in ``carry``.
    """
    shards = write_side_table(_build_index_shards(benchmark, window_words))
    columns = get_passthrough_columns(carry, _RESULT_COLUMNS)
    schema = StructType(
        [*docs.select(*columns).schema, *StructType.fromDDL(_MATCH_SCHEMA)]
    )

    def iter_indexes() -> Iterator[WuManberIndex]:
        return load_indexes(
            (row.to_pylist()[0] for row in shards.blocks(1)), index_bytes
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_cache: list[WuManberIndex] = []
        for chunk in chunks(batches, CHUNK_BYTES):
            parts = [
                part
                for batch in chunk.to_batches()
                for part in slices(batch, batch["_text"])
            ]
            collectors = [HitCollector(part["_text"]) for part in parts]
            for pass_idx, index in enumerate(index_cache or iter_indexes()):
                index_cache = [index] if index.is_last and not pass_idx else []
                for collector in collectors:
                    collector.search(index)
            for part, collector in zip(parts, collectors):
                yield pa.record_batch(
                    [*part.columns[:-1], *collector.columns()], schema.names
                )

    results = docs.select(*columns, text_or_empty().alias("_text")).mapInArrow(
        search_partition, schema
    )
    hit_count = size("hit_words").cast("bigint")
    is_contaminated = (hit_count > 0) & (words_per_hit * hit_count >= col("n_words"))
    return results.withColumn("contaminated", is_contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated."""
    return apply_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, carry=PACKED_COLUMNS).where(
            "not contaminated"
        ),
    )


def _build_index_shards(benchmark: DataFrame, window_words: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SHARD_SCHEMA))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items in slices(batch, batch["text"]):
                yield pa.RecordBatch.from_pylist(
                    [build_index_shard(*items.columns, window_words)], schema
                )

    items = benchmark.where(col("text") != "").select(
        "text", col("item_id").cast("string")
    )
    return items.mapInArrow(index_partition, INDEX_SHARD_SCHEMA)
