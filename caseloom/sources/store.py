"""Job output storage: Parquet tables partitioned by commit number.

A run or micro-batch reserves the next commit number with an empty marker file, writes
``<table>/commit_no=<n>`` for each table, then populates the marker. Readers skip partitions whose
marker is still empty, so an interrupted commit has no visible effect. Data files are never
rewritten or deleted, and a store supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from caseloom.operators.groups import first_row_per_group, salted_semi_join
from caseloom.session import run_concurrently
from caseloom.sources.files import Folder, qualify_path
from caseloom.sources.scratch import new_scratch_path, write_table

COMMIT_NO = "commit_no"

_COMMIT_MARKER_DIR = "_commits"
_FILE_ROW_INDEX = "_place_in_file"


@dataclass(frozen=True)
class Table:
    """A stored table and its merge semantics.

    Rows are appended by default. With a ``key``, they are upserted on that key.
    With an ``owner``, rows stay current until their parent row in the owner table is replaced.
    """

    name: str
    key: tuple[str, ...] = ()
    owner: Table | None = None


class Store:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.location = qualify_path(spark, folder)
        self._schemas: dict[Table, StructType] = {}

    def below(self, name: str) -> Store:
        """Return an independent store in a subfolder, for use by another writer."""
        return Store(self.spark, f"{self.location}/{name}")

    def has(self, table: Table) -> bool:
        """Check whether the table has any committed writes."""
        return bool(self._writes(table, self._markers()))

    def has_batch(self, batch_id: int) -> bool:
        """Check whether a streaming micro-batch has been committed."""
        return batch_id <= self._batch_id(_latest_commit_number(self._markers()))

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, optionally filtered by a semi join with ``matching``."""
        return self._current(table, self._markers(), matching).drop(COMMIT_NO)

    def changes(self, table: Table) -> DataFrame:
        """Read current rows written after the table's first commit, without scanning that commit."""
        markers = self._markers()
        table_commits = self._writes(table, markers)
        if len(table_commits) < 2:
            return self.read(table).limit(0)
        return self._current(table, markers | {min(table_commits): False}).drop(
            COMMIT_NO
        )

    def stream(self, table: Table, schema: str) -> DataFrame:
        """Stream all rows as they are written. A retried commit produces duplicate rows."""
        Folder(self.location).create(table.name)
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.location}/{table.name}")

    def unseen(self, df: DataFrame, table: Table, join_keys: list[str]) -> DataFrame:
        """Return the rows of ``df`` that have no match in the table on ``join_keys``."""
        return (
            df.join(self.read(table), join_keys, "left_anti") if self.has(table) else df
        )

    @contextmanager
    def commit(self, batch_id: int = -1) -> Iterator[Commit]:
        """Stage writes and commit them atomically, unless the block raises."""
        folder = Folder(self.location)
        markers = self._markers()
        commit_no = max(markers, default=0) + 1
        previous_commit_no = _latest_commit_number(markers)
        folder.write(f"{_COMMIT_MARKER_DIR}/{commit_no}", b"")
        yield Commit(self.location, commit_no, self._schemas)
        if _latest_commit_number(self._markers()) != previous_commit_no:
            raise RuntimeError(
                f"another job wrote to {self.location} meanwhile; run again"
            )
        folder.write(
            f"{_COMMIT_MARKER_DIR}/{commit_no}",
            b"%d" % max(batch_id, self._batch_id(previous_commit_no)),
        )

    def _markers(self) -> dict[int, bool]:
        """Map each reserved commit number to whether that commit completed."""
        sizes = Folder(self.location).sizes(_COMMIT_MARKER_DIR)
        return {int(name): bool(size) for name, size in sizes.items() if name.isdigit()}

    def _batch_id(self, commit_no: int) -> int:
        return (
            int(Folder(self.location).read(f"{_COMMIT_MARKER_DIR}/{commit_no}"))
            if commit_no
            else -1
        )

    def _writes(self, table: Table, markers: dict[int, bool]) -> list[int]:
        partitions = Folder(self.location).sizes(table.name)
        return [
            n
            for n, is_committed in markers.items()
            if is_committed and f"{COMMIT_NO}={n}" in partitions
        ]

    def _current(
        self, table: Table, markers: dict[int, bool], matching: DataFrame | None = None
    ) -> DataFrame:
        n_commits = len(self._writes(table, markers))
        commit_no = col(COMMIT_NO)
        if not n_commits:
            raise LookupError(f"{self.location} has no table {table.name}")
        path = f"{self.location}/{table.name}"
        stored_df = self.spark.read.load(path, "parquet", self._schemas.get(table))
        incomplete_commits = [
            n for n, is_committed in markers.items() if not is_committed
        ]
        df = stored_df.withColumn(
            _FILE_ROW_INDEX, stored_df.metadataColumn("_metadata")["row_index"]
        )
        df = df.filter(
            (commit_no <= _latest_commit_number(markers))
            & ~commit_no.isin(incomplete_commits)
        )
        if (
            matching is not None
            and table.key
            and set(table.key) <= set(matching.columns)
        ):
            df = df.join(matching, matching.columns, "left_semi")
        elif matching is not None:
            df = salted_semi_join(df, matching, matching.columns, _FILE_ROW_INDEX)
        if table.owner and len(self._writes(table.owner, markers)) > 1:
            owner_df = self._current(table.owner, markers)
            df = salted_semi_join(
                df, owner_df, [*table.owner.key, COMMIT_NO], _FILE_ROW_INDEX
            )
        if table.key and n_commits > 1:
            df = first_row_per_group(df, table.key, [commit_no.desc()])
        return df.select(*stored_df.columns)


@dataclass(frozen=True)
class Commit:
    """An in-progress commit whose writes are not yet visible to readers."""

    location: str
    number: int
    schemas: dict[Table, StructType]

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` to a table and read it back. Call at most once per table in a commit."""
        self.schemas[table] = df.schema
        return write_table(
            df, f"{self.location}/{table.name}/{COMMIT_NO}={self.number}"
        )

    def write_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Run ``write`` concurrently for several independent tables."""
        writes = [partial(self.write, table, df) for table, df in tables.items()]
        return run_concurrently(next(iter(tables.values())).sparkSession, *writes)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared checkpoint folder."""
    return Store(spark, new_scratch_path(spark, "store"))


def _latest_commit_number(markers: dict[int, bool]) -> int:
    return max(
        (commit_no for commit_no, is_committed in markers.items() if is_committed),
        default=0,
    )
