"""Block nested-loop search of a large table with a potentially large set of queries.

The large table is not shuffled. Each task loads one bounded chunk of it at a time and streams the
queries from shared storage in blocks. Nothing is broadcast, row pairs exist only within a task,
and only the top hits of each chunk are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from caseloom.sources.files import Folder
from caseloom.sources.scratch import new_scratch_path

CHUNK_BYTES = 48 << 20
QUERIES_PER_BLOCK = 256

# Rows can be megabytes wide, so Parquet must check sizes sooner than its default of 100 rows.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Maps a block of queries to the columns of their hits in one chunk.
SearchFunction = Callable[[pa.RecordBatch], list]


@dataclass(frozen=True)
class SideTable:
    """A Parquet table in shared storage that tasks can read directly and repeatedly."""

    location: str

    def blocks(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        """Yield all rows in a deterministic order, in batches of at most ``batch_size``."""
        folder = Folder(self.location)
        for name in sorted(
            name for name in folder.sizes("") if name.endswith(".parquet")
        ):
            with folder.open(name) as source:
                yield from pq.ParquetFile(source).iter_batches(
                    batch_size, use_threads=False
                )


class TopKTracker:
    """Tracks the top ``k`` entries per group, ordered by descending score, then ascending rank.

    ``floors`` holds each group's minimum accepted score. It starts at ``lowest`` and never
    decreases, so candidates whose upper bound is below it can be safely pruned.
    """

    def __init__(self, lowest: np.ndarray, k: int) -> None:
        self.k, self.floors = k, lowest.astype(np.int64)
        self.contests = self.scores = self.ranks = np.zeros(0, np.int64)
        self._last_ranks = np.full(len(lowest), np.iinfo(np.int64).max)

    def offer(self, groups: np.ndarray, scores: np.ndarray, ranks: np.ndarray) -> None:
        """Merge new candidates into each group's top ``k`` and update the score thresholds."""
        thresholds = self.floors[groups]
        mask = (scores > thresholds) | (
            (scores == thresholds) & (ranks < self._last_ranks[groups])
        )
        groups = np.append(self.contests, groups[mask])
        scores = np.append(self.scores, scores[mask])
        ranks = np.append(self.ranks, ranks[mask])
        order = np.lexsort((ranks, -scores, groups))
        positions = np.arange(len(order)) - np.searchsorted(
            groups[order], groups[order]
        )
        top_k = order[positions < self.k]
        kth = order[positions == self.k - 1]
        self.contests, self.scores, self.ranks = (
            groups[top_k],
            scores[top_k],
            ranks[top_k],
        )
        self.floors[groups[kth]], self._last_ranks[groups[kth]] = (
            scores[kth],
            ranks[kth],
        )


def write_wide_rows(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory with small row groups and read it back."""
    df.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_side_table(df: DataFrame) -> SideTable:
    """Write ``df`` to shared storage so that tasks can read it directly."""
    location = new_scratch_path(df.sparkSession, "side")
    write_wide_rows(df, location)
    return SideTable(location)


def search_in_blocks(
    corpus: DataFrame,
    queries: DataFrame,
    search_factory: Callable[[pa.Table], SearchFunction],
    hit_schema: StructType,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Run every block of ``queries`` against every chunk of ``corpus`` and return the hits."""
    query_table = write_side_table(queries.hint("rebalance"))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for search in map(search_factory, chunks(batches, CHUNK_BYTES)):
            for block in query_table.blocks(queries_per_block):
                yield pa.record_batch(search(block), hit_schema.names)

    return corpus.mapInArrow(search_partition, hit_schema)


def chunks(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    """Group consecutive batches into tables of at most ``max_bytes``.

    A batch that exceeds the limit is yielded as its own table.
    """
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        if buffer and buffer_bytes + batch.nbytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(batch)
        buffer_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)
