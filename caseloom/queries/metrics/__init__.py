"""Queries for per-dataset counts, rankings and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import cases, metrics
from caseloom.plans import analyze
from caseloom.queries.cases import case_table, reaction_table
from caseloom.sources.store import create_scratch_store
from caseloom.sources.warehouse import Warehouse


def case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct, serious and expedited case counts, serious share and reporting period."""
    listing = Warehouse(spark, data_dir).listing
    return metrics.compute_case_totals(
        cases.case_table(listing), listing.select("dataset_id").distinct()
    )


def case_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked case counts by age bucket, sex, country and reporter."""
    return metrics.compute_case_distributions(case_table(spark, data_dir))


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked reaction counts by outcome."""
    return metrics.compute_outcome_distribution(reaction_table(spark, data_dir))


def top_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reported reaction terms."""
    return metrics.top_reactions(
        cases.explode_terms(Warehouse(spark, data_dir).listing)
    )


def top_serious_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reported reaction terms among serious reports."""
    return metrics.top_serious_reactions(reaction_table(spark, data_dir))


def reaction_tabulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions and distinct cases per term, with a seriousness breakdown and deaths."""
    return metrics.tabulate_reactions(reaction_table(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases received per month, with the change from the previous non-empty month."""
    return metrics.compute_monthly_trend(case_table(spark, data_dir))


def trend_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest- and highest-volume months and the largest increase and decrease."""
    return metrics.compute_trend_highlights(monthly_trend(spark, data_dir))


def analyze_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyze job on all registered datasets and return the stored results for each."""
    tables = Warehouse(spark, data_dir)
    return analyze.analyze_datasets(
        tables.listing, tables["datasets"], create_scratch_store(spark)
    )
