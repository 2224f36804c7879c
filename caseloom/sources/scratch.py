"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from caseloom.session import is_local
from caseloom.sources.files import Folder, qualify_path

# Maps each shared folder to the subfolder created by this process and its cleanup callback.
_own_folders: dict[str, tuple[str, Callable[[], None]]] = {}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    checkpoint_dir = _shared_folder(spark)
    if checkpoint_dir not in _own_folders:
        location = qualify_path(spark, checkpoint_dir)
        name, cleanup = Folder(location).create_temporary("caseloom")
        _own_folders[checkpoint_dir] = f"{location}/{name}", cleanup
    return f"{_own_folders[checkpoint_dir][0]}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to a scratch table that survives executor loss.

    This truncates the lineage and lets Spark plan later steps using the table's actual size.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads them back."""
    _create_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitions(rows: DataFrame, partition_expr: Column, path: str) -> list[str]:
    """Write ``rows`` partitioned by ``partition_expr`` and return the partition folder names.

    Each partition can be read independently. Folder names have the form ``shelf=<value>``.
    """
    rebalanced_df = rows.withColumn("shelf", partition_expr).hint("rebalance", "shelf")
    _create_writer(rebalanced_df).partitionBy("shelf").parquet(path)
    names = Folder(qualify_path(rows.sparkSession, path)).sizes("")
    return sorted(name for name in names if name.startswith("shelf="))


def cleanup_scratch_folders() -> None:
    """Delete this process's scratch folders, invalidating any DataFrames that read from them."""
    while _own_folders:
        _, (_, cleanup) = _own_folders.popitem()
        cleanup()


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return (
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", 1)
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseloom-"))
    return sc.getCheckpointDir()
