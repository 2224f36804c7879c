"""Backfills that replay stored tables through the streaming jobs and query the resulting state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.grounding import select_grounding_context
from caseloom.queries.evidence import load_packets
from caseloom.sources import inbox
from caseloom.sources.scratch import materialize, new_scratch_path
from caseloom.sources.store import Store, create_scratch_store
from caseloom.sources.warehouse import Warehouse
from caseloom.streaming import cases, intake, review
from caseloom.streaming.runtime import compute_batch_size, replay


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's accepted and quarantined rows and whether it is valid."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    intake.validate_rows(replay(tables["line_listing"]), store).catch_up()
    return intake.get_dataset_validity(store)


def stream_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the case table incrementally from out-of-order rows."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    cases.maintain_case_table(replay(tables["line_listing"]), store).catch_up()
    return store.read(cases.CASES).drop("country_source", "qualification")


def stream_monthly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly case counts incrementally; late rows can move cases between months."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    cases.maintain_monthly_cases(replay(tables["line_listing"]), store).catch_up()
    return cases.monthly_cases(store)


def stream_top_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten terms per product and quarter incrementally as reports arrive."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    listing_stream = replay(tables["line_listing"])
    cases.maintain_top_reactions(listing_stream, tables["datasets"], store).catch_up()
    return cases.get_quarterly_top_terms(store)


def stream_expedited_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one 15-day alert per case with a row that is both serious and expedited."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    cases.raise_expedited_alerts(replay(tables["line_listing"]), store).catch_up()
    return store.read(cases.ALERTS)


def stream_review_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build review entries incrementally, handling late and duplicate commands."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    review.maintain_review_state(
        replay(tables["review_events"]), tables.sections, store
    ).catch_up()
    return review.get_review_entries(store)


def stream_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check drafts as they arrive and return each section's latest grounding verdict."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    drafts = replay(tables["narratives"])
    review.check_drafts(
        drafts,
        select_grounding_context(load_packets(tables)),
        tables.claim_rules,
        store,
    ).catch_up()
    return review.get_section_verdicts(store)


def stream_overdue_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drafts with no review action within three days, using the draft and command streams."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    drafts = replay(tables["narratives"])
    events = replay(tables["review_events"])
    review.track_review_deadlines(drafts, events, tables.sections, store).catch_up()
    return review.get_overdue_drafts(store)
