"""Streaming jobs over listing rows: the case table, monthly counts, top terms and 15-day alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, isnotnull, lit, to_date, trunc

from caseloom.functions.cells import year_month
from caseloom.operators.cases import (
    build_case_versions,
    filter_rows_with_case_id,
    merge_versions,
    normalized,
    explode_terms,
)
from caseloom.operators.metrics import is_expedited, is_serious, get_top_terms
from caseloom.operators.portfolio import with_product
from caseloom.schema import CASE_KEY
from caseloom.sources.store import Commit, Store, Table
from caseloom.streaming.first_rows import first_row_moves
from caseloom.streaming.runtime import StreamingJob

REPORTING_DEADLINE_DAYS = 15

_QUARTER_KEY = ["product_name", "quarter_start"]

CASES = Table("current_cases", key=tuple(CASE_KEY))
MONTHLY_COUNTS = Table("monthly_counts", key=("dataset_id", "year_month"))
ALERTS = Table("expedited_alerts", key=tuple(CASE_KEY))
TERM_COUNTS = Table("quarterly_term_counts", key=(*_QUARTER_KEY, "term"))
TOP_TERM_CANDIDATES = Table("quarterly_contenders", key=(*_QUARTER_KEY, "term"))


def maintain_case_table(listing_df: DataFrame, store: Store) -> StreamingJob:
    """Upsert cases into ``CASES``. A late-arriving earlier row fully replaces the stored row."""
    cases_df = merge_versions(build_case_versions(listing_df))
    return StreamingJob(
        cases_df, store, lambda batch_df, commit: commit.write(CASES, batch_df)
    )


def maintain_monthly_cases(listing_df: DataFrame, store: Store) -> StreamingJob:
    """Incrementally update ``MONTHLY_COUNTS``.

    When a case's first row changes, the case is retracted from its old month and added to the new
    one. Both rows come from the case's streaming state, so nothing is reread or recounted.
    """
    versions_df = normalized(filter_rows_with_case_id(listing_df)).select(
        *CASE_KEY,
        "row_order",
        year_month(col("received_date")).alias("year_month"),
        lit(1).alias("n_cases"),
        is_serious().cast("int").alias("n_serious"),
        is_expedited().cast("int").alias("n_expedited"),
    )
    count_columns = ("n_cases", "n_serious", "n_expedited")
    counts_df = (
        first_row_moves(versions_df, ["row_order"])
        .filter(isnotnull("year_month"))
        .groupBy(*MONTHLY_COUNTS.key)
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in count_columns))
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.write(MONTHLY_COUNTS, batch_df)

    return StreamingJob(counts_df, store, write_batch, chains_aggregates=True)


def monthly_cases(store: Store) -> DataFrame:
    """Return the stored counts for months with at least one case."""
    return store.read(MONTHLY_COUNTS).filter("n_cases > 0")


def raise_expedited_alerts(listing_df: DataFrame, store: Store) -> StreamingJob:
    """Upsert one alert into ``ALERTS`` per case with a row that is both serious and expedited."""
    alerts_df = (
        normalized(filter_rows_with_case_id(listing_df))
        .filter(is_serious() & is_expedited())
        .groupBy(*CASE_KEY)
        .agg(
            F.min("row_order").alias("row_order"),
            F.min("received_date").alias("clock_start"),
        )
        .withColumn("due_date", date_add("clock_start", REPORTING_DEADLINE_DAYS))
    )
    return StreamingJob(
        alerts_df, store, lambda batch_df, commit: commit.write(ALERTS, batch_df)
    )


def maintain_top_reactions(
    listing_df: DataFrame, datasets_df: DataFrame, store: Store
) -> StreamingJob:
    """Incrementally update term counts and ``TOP_TERM_CANDIDATES`` per product and report quarter.

    Counts only increase, so any current top term was also a top term in the micro-batch that last
    updated it.
    """
    counts_df = (
        explode_terms(
            with_product(listing_df.filter(isnotnull("report_date")), datasets_df)
        )
        .withColumn("quarter_start", trunc(to_date("report_date"), "quarter"))
        .groupBy(*TERM_COUNTS.key)
        .agg(count("*").alias("n_reactions"))
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        top_terms_df = get_top_terms(commit.write(TERM_COUNTS, batch_df), _QUARTER_KEY)
        commit.write(TOP_TERM_CANDIDATES, top_terms_df.drop("rank_no"))

    return StreamingJob(counts_df, store, write_batch)


def get_quarterly_top_terms(store: Store) -> DataFrame:
    """Return the ranked top terms for each product and quarter."""
    return get_top_terms(store.read(TOP_TERM_CANDIDATES), _QUARTER_KEY)
