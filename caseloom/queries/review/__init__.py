"""Queries for medical review state and the reports blocked on review."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import grounding, review
from caseloom.operators.evidence import explode_sections
from caseloom.operators.groups import disable_broadcast
from caseloom.plans import review as review_job
from caseloom.queries.evidence import load_packets
from caseloom.schema import SECTION_KEY
from caseloom.sources.store import create_scratch_store
from caseloom.sources.warehouse import Warehouse

BACKLOG_DATE = datetime.date(2026, 7, 1)


def load_accepted_commands(tables: Warehouse) -> DataFrame:
    """Load the accepted commands from the review log."""
    return review.filter_accepted_commands(tables["review_events"], tables.sections)


def load_reviews(tables: Warehouse) -> review_job.Reviews:
    """Load the saved reviews and apply all accepted commands from the log."""
    return review_job.read_reviews(
        tables["review_files"], load_accepted_commands(tables)
    )


def load_drafts_with_decisions(tables: Warehouse) -> DataFrame:
    """Load each usable draft with its first review decision."""
    drafts = review.filter_usable_drafts(tables["narratives"], tables.sections)
    return review.with_decisions(drafts, load_accepted_commands(tables))


def review_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each section's status, notes and edited text from the command log alone."""
    return review.review_state(load_accepted_commands(Warehouse(spark, data_dir)))


def refused_review_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected commands with the rejection reason, so their authors can be notified."""
    tables = Warehouse(spark, data_dir)
    rejected_commands = review.refused_commands(
        tables["review_events"], tables.sections
    )
    return rejected_commands.select("event_id", *SECTION_KEY, "review_action", "reason")


def review_state_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all saved JSON states through the store and return their entries."""
    tables = Warehouse(spark, data_dir)
    store = create_scratch_store(spark)
    return review_job.import_states(tables["review_files"], store)


def apply_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the review job and return the stored entries after all commands are processed."""
    tables = Warehouse(spark, data_dir)
    return review_job.apply_reviews(
        tables["review_files"],
        tables["review_events"],
        tables.sections,
        create_scratch_store(spark),
    )


def review_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each section's display text and whether its report can be finalized."""
    gate = _build_review_gate(Warehouse(spark, data_dir))
    return gate.select(
        *SECTION_KEY, "draft_id", "status", "shown", "body", "report_ready"
    )


def draft_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draft's first review decision and time to decision."""
    decisions = load_drafts_with_decisions(Warehouse(spark, data_dir))
    return decisions.select("draft_id", "n_commands", "decision", "wait_seconds")


def stale_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sections that would be published with text generated after their approval."""
    tables = Warehouse(spark, data_dir)
    drafts = review.filter_usable_drafts(tables["narratives"], tables.sections)
    return review.find_stale_approvals(
        _build_review_gate(tables), drafts, load_accepted_commands(tables)
    )


def review_backlog(
    spark: SparkSession, data_dir: str, as_of_date: datetime.date = BACKLOG_DATE
) -> DataFrame:
    """Return each section blocking a valid report, with its grounding verdict and wait time."""
    tables = Warehouse(spark, data_dir)
    context = grounding.select_grounding_context(load_packets(tables, valid_only=True))
    checked_sections = grounding.check_texts(
        _build_review_gate(tables), context, tables.claim_rules
    )
    return review.build_review_backlog(checked_sections, as_of_date)


def _build_review_gate(tables: Warehouse) -> DataFrame:
    sections = explode_sections(
        tables["datasets"].select("dataset_id"), tables.sections
    )
    drafts = review.get_latest_drafts(tables["narratives"], tables.sections)
    section_drafts = disable_broadcast(sections).join(drafts, SECTION_KEY, "left")
    return review.apply_review_gate(
        section_drafts, disable_broadcast(load_reviews(tables).entries)
    )
