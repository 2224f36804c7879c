"""Analyses, estimates and models across products and reporting periods."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import itemsets, learning, portfolio, sketches
from caseloom.queries.cases import case_table
from caseloom.queries.review import load_drafts_with_decisions
from caseloom.sources.store import Table, create_scratch_store
from caseloom.sources.warehouse import Warehouse

DATASET_SKETCHES = Table("dataset_sketches", key=("dataset_id",))

TRIAGE_CUTOFF = datetime.date(2025, 1, 1)
REVIEW_RISK_CUTOFF = datetime.date(2025, 7, 1)


def product_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per product and calendar month across all periods, with running totals."""
    tables = Warehouse(spark, data_dir)
    return portfolio.compute_product_monthly_volume(tables.listing, tables["datasets"])


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each period's term counts with the product's previous period and running total."""
    tables = Warehouse(spark, data_dir)
    return portfolio.compare_periods(tables.listing, tables["datasets"])


def case_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by receipt year, age bucket, sex and country, with all subtotals."""
    return portfolio.build_case_cube(case_table(spark, data_dir))


def reporting_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term's reporting rate for a product with that of all other products."""
    tables = Warehouse(spark, data_dir)
    return portfolio.compute_reporting_ratios(tables.listing, tables["datasets"])


def frequent_reaction_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four terms that co-occur within a case."""
    return itemsets.find_frequent_reaction_sets(Warehouse(spark, data_dir).listing)


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per dataset and estimate distinct cases and terms from the sketches alone."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    dataset_sketches = sketches.dataset_sketches(tables.listing, tables["datasets"])
    with store.commit() as commit:
        commit.write(DATASET_SKETCHES, dataset_sketches)
    return sketches.estimate_distinct_counts(store.read(DATASET_SKETCHES))


def approx_top_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms per receipt year, with approximate counts."""
    return sketches.estimate_frequent_terms(Warehouse(spark, data_dir).listing)


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate patient age quartiles by dataset and seriousness."""
    return sketches.estimate_age_quartiles(Warehouse(spark, data_dir).listing)


def seriousness_triage_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRIAGE_CUTOFF
) -> DataFrame:
    """Predict the probability that each case received on or after ``cutoff`` is serious."""
    return learning.predict_seriousness(Warehouse(spark, data_dir).listing, cutoff)


def review_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = REVIEW_RISK_CUTOFF
) -> DataFrame:
    """Predict the probability that each draft generated on or after ``cutoff`` fails review."""
    return learning.predict_review_risk(
        load_drafts_with_decisions(Warehouse(spark, data_dir)), cutoff
    )


def reaction_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each case to one of twenty clusters based on its reactions."""
    return learning.cluster_reaction_profiles(Warehouse(spark, data_dir).listing)
