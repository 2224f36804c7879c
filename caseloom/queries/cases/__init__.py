"""Queries that normalize cases and reactions and audit the issues normalization can mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import audits, cases, duplicates
from caseloom.sources.warehouse import Warehouse


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized flags, country, age and received date of every raw row."""
    return cases.normalized(Warehouse(spark, data_dir).listing).select(
        "row_order",
        "dataset_id",
        "seriousness",
        "expedited",
        "country",
        "country_source",
        "age_years",
        "age_bucket",
        "received_date",
    )


def case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized row per case, taken from its first source row."""
    return cases.case_table(Warehouse(spark, data_dir).listing)


def rows_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows for each case."""
    return cases.count_rows_per_case(Warehouse(spark, data_dir).listing)


def reaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reported term, paired with its outcome."""
    return cases.build_reaction_table(Warehouse(spark, data_dir).listing)


def normalization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what normalization padded, dropped or defaulted in each dataset."""
    return cases.build_normalization_report(Warehouse(spark, data_dir).listing)


def case_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every case in source order, with its attributes and distinct reactions."""
    return cases.build_case_listing(Warehouse(spark, data_dir).listing)


def followup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case attributes that follow-up rows fill in or contradict."""
    return audits.find_followup_conflicts(Warehouse(spark, data_dir).listing)


def split_term_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that were likely split in two on an embedded comma."""
    return audits.find_split_term_candidates(Warehouse(spark, data_dir).listing)


def expedited_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cases by seriousness and 15-day status, with their recorded criteria."""
    return audits.audit_expedited_cases(Warehouse(spark, data_dir).listing)


def case_audit_sample(
    spark: SparkSession, data_dir: str, salt: str = "audit"
) -> DataFrame:
    """Return a deterministic 5% sample of cases, stratified by dataset and seriousness."""
    return audits.sample_cases_for_audit(case_table(spark, data_dir), salt)


def duplicate_case_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cases that probably describe the same event."""
    return duplicates.find_duplicate_pairs(Warehouse(spark, data_dir).listing)


def duplicate_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of probable duplicates, each with the canonical case to keep."""
    return duplicates.find_duplicate_clusters(Warehouse(spark, data_dir).listing)
