"""Streaming file ingestion and row validation: load valid data and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, bool_and, col, count, lit, when

from caseloom.operators.groups import tiled_join
from caseloom.operators.validation import (
    ERROR,
    get_applicable_checks,
    fails_any,
    failed_check_findings,
)
from caseloom.plans.ingest import DELIVERY, tables_of, take_in, unsettled
from caseloom.schema import require_listing
from caseloom.sources.inbox import decode_files
from caseloom.sources.scratch import materialize
from caseloom.sources.store import Commit, Store, Table
from caseloom.sources.watching import WatchedFolder
from caseloom.streaming.runtime import StreamingJob

LANDED_ROWS = Table("landed_rows")
LANDED_FILES = Table("landed_files")

ACCEPTED_ROWS = Table("accepted_rows")
QUARANTINED_ROWS = Table("quarantined_rows")
ROUTED_COUNTS = Table("routed_counts")


def ingest_files(inbox: WatchedFolder, store: Store) -> StreamingJob:
    """Ingest each file in a watched folder once, recording a reason for every rejected file."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        ingested = take_in(decode_files(batch_df, inbox.folder), "file_path")
        commit.write_all({LANDED_ROWS: ingested.rows, LANDED_FILES: ingested.receipts})

    return StreamingJob(inbox.stream(), store, process_batch, inbox.look)


def register_landed_files(deliveries: DataFrame, store: Store) -> None:
    """Load landed files that match a pending delivery into the ingest tables, once each."""
    pending = unsettled(deliveries, store).select(DELIVERY, "dataset_id", "file_path")
    receipts = materialize(pending.join(store.read(LANDED_FILES), "file_path"))
    landed_rows = store.read(LANDED_ROWS, matching=receipts.select("file_path"))
    delivery_rows = tiled_join(
        landed_rows, receipts[pending.columns], ["file_path"], "row_no"
    )
    with store.commit() as commit:
        commit.write_all(tables_of(receipts, delivery_rows))


def landed_files(store: Store) -> DataFrame:
    """Return each file seen so far, with its status and its row count in the raw table."""
    if not store.has(LANDED_FILES):
        schema = "file_path string, status string, sha256 string, n_rows_stored bigint"
        return store.spark.createDataFrame([], schema)
    counts = (
        store.read(LANDED_ROWS)
        .groupBy("file_path")
        .agg(count("*").alias("n_rows_stored"))
    )
    receipts = store.read(LANDED_FILES).select("file_path", "status", "sha256")
    return receipts.join(counts, "file_path", "left").fillna(0)


def validate_rows(df: DataFrame, store: Store) -> StreamingJob:
    """Route each row to the accepted or quarantine table, and record per-batch row counts."""
    checks = get_applicable_checks(require_listing(df), ERROR)
    is_invalid = fails_any(checks)
    failed_checks = array_compact(failed_check_findings(checks))

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        accepted, quarantined = commit.write_all(
            {
                ACCEPTED_ROWS: batch_df.filter(~is_invalid),
                QUARANTINED_ROWS: batch_df.filter(is_invalid).withColumn(
                    "failed_checks", failed_checks
                ),
            }
        )
        counts = _to_routed_counts(accepted, bad=False).unionByName(
            _to_routed_counts(quarantined, bad=True)
        )
        commit.write(ROUTED_COUNTS, _aggregate_routed_counts(counts))

    return StreamingJob(df, store, process_batch)


def get_dataset_validity(store: Store) -> DataFrame:
    """Return each dataset's cumulative accepted and quarantined row counts and validity flag."""
    return _aggregate_routed_counts(store.read(ROUTED_COUNTS))


def _aggregate_routed_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dataset_id").agg(
        F.sum("n_accepted").alias("n_accepted"),
        F.sum("n_quarantined").alias("n_quarantined"),
        F.min("first_bad_row").alias("first_bad_row"),
        bool_and("is_valid").alias("is_valid"),
    )


def _to_routed_counts(df: DataFrame, bad: bool) -> DataFrame:
    return df.select(
        "dataset_id",
        lit(int(not bad)).alias("n_accepted"),
        lit(int(bad)).alias("n_quarantined"),
        when(lit(bad), col("row_order")).alias("first_bad_row"),
        lit(not bad).alias("is_valid"),
    )
