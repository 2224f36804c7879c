"""Queries that read, validate and load delivered files and raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import validation
from caseloom.plans import analyze, merge
from caseloom.schema import CASE_KEY
from caseloom.sources import inbox
from caseloom.sources.scratch import new_scratch_path
from caseloom.sources.store import create_scratch_store
from caseloom.sources.warehouse import Warehouse


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw cells from all readable CSV files in the inbox, keeping each file's row order."""
    return _scan_inbox(Warehouse(spark, data_dir), "csv")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw cells from the first sheet of each readable workbook in the inbox."""
    return _scan_inbox(Warehouse(spark, data_dir), "xlsx", "xls")


def invalid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells that cause their dataset to fail validation."""
    return validation.invalid_cells(Warehouse(spark, data_dir).listing)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blocking errors and warnings for each dataset."""
    tables = Warehouse(spark, data_dir)
    return validation.build_validation_report(tables.listing, tables["datasets"])


def analyze_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyze job per delivered file and return each file's status and summary metrics."""
    tables = Warehouse(spark, data_dir)
    results = analyze.analyze_deliveries(tables["deliveries"], tables["inbox_files"])
    return results.drop("file_path", "problem")


def case_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the case table, upsert the deliveries and return the inserted or updated cases."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    merge.seed_case_table(tables.listing, store)
    return merge.merge_deliveries(
        tables["deliveries"], tables["inbox_files"], store
    ).select(
        *CASE_KEY,
        "change_type",
        "n_rows",
        "seriousness",
        "age_bucket",
        "country",
        "received_date",
    )


def _scan_inbox(tables: Warehouse, *suffixes: str) -> DataFrame:
    folder = new_scratch_path(tables.spark, "inbox")
    files = inbox.unpack_archive(
        tables["inbox_files"].filter(inbox.has_suffix(*suffixes)), folder
    )
    return inbox.select_data_rows(inbox.decode_files(files, folder, hashed=False))
