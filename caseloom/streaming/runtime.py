"""Shared streaming runtime: an exactly-once sink and replay of stored tables as streams.

No job sets a watermark, because safety reports must include arbitrarily late data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseloom.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    force_evaluation,
    get_parallelism,
)
from caseloom.sources.scratch import materialize, new_scratch_path
from caseloom.sources.store import Commit, Store

REPLAY_BATCHES = 3
MIN_FILES_PER_BATCH = 4

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Without this, Spark keeps a finished query's shuffle files until they are garbage collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# State grows with the number of cases, so keep it in RocksDB rather than on the executor heap.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark rejects chained aggregations because a watermark could drop rows between them, and the
# downstream aggregation treats each update as a new row. There is no watermark here, and
# ``get_first_row_per_case`` relies on the latter behaviour.
_STATEFUL_CHAINING_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
_CATCH_UP_TRIGGER_INTERVAL = "500 milliseconds"


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job whose ``handle`` callback writes each micro-batch in a single commit.

    The streaming query holds all keyed state and emits the changed rows; ``handle`` never reads the
    store. ``reads_once`` declares that ``handle`` consumes the entire batch exactly once; otherwise
    the batch is materialized first. Each commit records its batch id, so a batch that Spark replays
    after a restart is not written twice.

    ``look`` is called at startup and once per interval, for sources that must be polled.
    ``followers`` are downstream jobs that run concurrently, each streaming the output of the jobs
    before it. Spark's stateful operator correctness check is disabled only when
    ``chains_aggregates`` is set.
    """

    stream: DataFrame
    store: Store
    handle: Callable[[DataFrame, Commit], object]
    look: Callable[[], None] = lambda: None
    mode: str = "update"
    reads_once: bool = True
    followers: Sequence[StreamingJob] = ()
    chains_aggregates: bool = False

    def catch_up(self) -> list[StreamingQuery]:
        """Process all available data, stop, and return the terminated queries."""
        return self._run(None, _CATCH_UP_TRIGGER_INTERVAL, availableNow=True)

    def keep_running(self, interval: str) -> None:
        """Process new data at a trigger interval such as '1 minute', until the query is stopped."""
        seconds_sql = (
            "select unix_seconds(timestamp_seconds(0) + cast(:every as interval))"
        )
        seconds = self.stream.sparkSession.sql(
            seconds_sql, {"every": interval}
        ).first()[0]
        self._run(max(seconds, 1), interval, processingTime=interval)

    def _run(
        self, poll_seconds: int | None, downstream_interval: str, **trigger: bool | str
    ) -> list[StreamingQuery]:
        spark = self.stream.sparkSession
        parallelism = dict.fromkeys(
            (SHUFFLE_PARTITIONS_KEY, _LISTING_PARALLELISM_KEY), get_parallelism(spark)
        )
        with default_settings(
            spark, _STREAM_SETTINGS | SHUFFLE_CLEANUP_SETTINGS | parallelism
        ), ExitStack() as stack:
            self.look()
            main_query = self._start(stack, **trigger)
            downstream = [
                job._start(stack, processingTime=downstream_interval)
                for job in self.followers
            ]
            while main_query.awaitTermination(poll_seconds) is False:
                for error in filter(None, (query.exception() for query in downstream)):
                    raise error
                self.look()
            for query in downstream:
                query.processAllAvailable()
        return [main_query, *downstream]

    def _start(self, stack: ExitStack, **trigger: bool | str) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.mode)
            .option("checkpointLocation", f"{self.store.location}/_checkpoint")
            .foreachBatch(self._commit)
            .trigger(**trigger)
        )
        with default_settings(
            self.stream.sparkSession,
            _STATEFUL_CHAINING_SETTINGS if self.chains_aggregates else {},
        ):
            query = writer.start()
        stack.callback(query.stop)
        return query

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.has_batch(batch_id):
            # Spark only commits a batch's state when its rows are consumed.
            force_evaluation(batch_df)
            return
        # Spark disables AQE for stateful streams. This batch is already planned, so restore the
        # session's setting for the write queries, which need AQE to split skewed partitions.
        conf = batch_df.sparkSession.conf
        stream_aqe_setting = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, self.store.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            with self.store.commit(batch_id) as commit:
                self.handle(
                    batch_df if self.reads_once else materialize(batch_df), commit
                )
        finally:
            conf.set(_AQE_ENABLED_KEY, stream_aqe_setting)


def replay(df: DataFrame, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored table as a stream of roughly ``batches`` micro-batches, for backfills."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "replay")
    rows_per_file = compute_batch_size(df.count(), batches * MIN_FILES_PER_BATCH)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    n_files = staged_df.filter("_metadata.row_index = 0").count()
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", compute_batch_size(n_files, batches)
    ).parquet(path)


def compute_batch_size(total: int, batches: int = REPLAY_BATCHES) -> int:
    """Return the batch size (at least 1) needed to fit ``total`` items into ``batches`` batches."""
    return max(1, math.ceil(total / batches))
