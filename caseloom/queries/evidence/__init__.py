"""Queries for evidence and the packets, prompts and narratives derived from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseloom.operators import evidence, prompts
from caseloom.operators.validation import filter_valid_datasets
from caseloom.schema import SECTION_KEY
from caseloom.sources.models import create_replay_model
from caseloom.sources.store import create_scratch_store
from caseloom.sources.warehouse import Warehouse

# Evidence that is planned for these sections but not computed by the analysis.
PLANNED_EVIDENCE = {"serious_alerts": ("listing.expedited_case_ids",)}


def load_dossiers(warehouse: Warehouse, valid_only: bool = False) -> DataFrame:
    """Build the dossiers for the registered datasets."""
    datasets = warehouse["datasets"]
    if valid_only:
        datasets = filter_valid_datasets(datasets, warehouse.listing)
    return evidence.build_dossiers(warehouse.listing, datasets)


def load_packets(warehouse: Warehouse, valid_only: bool = False) -> DataFrame:
    """Build the evidence packets for the registered datasets."""
    return evidence.build_packets(
        load_dossiers(warehouse, valid_only), warehouse.sections
    )


def evidence_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen evidence display values for every registered dataset."""
    return evidence.evidence_table(load_dossiers(Warehouse(spark, data_dir))).drop(
        "provenance"
    )


def evidence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence for every valid dataset, with its provenance."""
    return evidence.evidence_table(
        load_dossiers(Warehouse(spark, data_dir), valid_only=True)
    )


def evidence_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packet for each dataset and section: evidence, limitations, rules and case ids."""
    return evidence.describe_packets(load_packets(Warehouse(spark, data_dir)))


def missing_evidence(
    spark: SparkSession,
    data_dir: str,
    extra_required: Mapping[str, Sequence[str]] = PLANNED_EVIDENCE,
) -> DataFrame:
    """Find drafted sections that are unknown or require evidence that was never computed."""
    warehouse = Warehouse(spark, data_dir)
    requests = warehouse["narratives"]
    valid_datasets = filter_valid_datasets(warehouse["datasets"], warehouse.listing)
    return evidence.find_missing_evidence(
        requests, valid_datasets, warehouse.sections, extra_required
    )


def evidence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evidence changed by rows arriving after the data lock, and the affected sections."""
    warehouse = Warehouse(spark, data_dir)
    return evidence.detect_evidence_drift(
        warehouse.listing, warehouse["datasets"], warehouse.sections
    )


def section_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system and user messages for every packet."""
    warehouse = Warehouse(spark, data_dir)
    return prompts.build_section_prompts(load_packets(warehouse), warehouse.templates)


def echo_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each section's offline narrative, which echoes its evidence table."""
    drafts = prompts.with_offline_drafts(load_packets(Warehouse(spark, data_dir)))
    return drafts.select(
        *SECTION_KEY, col("draft_text").alias("narrative"), "model_name"
    )
