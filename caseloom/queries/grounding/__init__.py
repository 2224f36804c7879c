"""Queries that check whether drafts and edits are grounded in their evidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseloom.config import ClaimRule
from caseloom.operators import grounding, review
from caseloom.operators.evidence import explode_sections
from caseloom.queries.evidence import load_packets
from caseloom.queries.review import load_accepted_commands, load_reviews
from caseloom.schema import SECTION_KEY
from caseloom.sources.warehouse import Warehouse


def narrative_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct numbers from each draft."""
    return grounding.extract_narrative_numbers(Warehouse(spark, data_dir)["narratives"])


def packet_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the allowed numbers from the evidence packet for each dataset and section."""
    return grounding.extract_packet_numbers(load_packets(Warehouse(spark, data_dir)))


def numeric_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each draft for numbers that are missing from its section's evidence."""
    tables = Warehouse(spark, data_dir)
    return _load_checked_drafts(tables, rules=()).select(
        "draft_id", "n_numbers", col("bad_numbers").alias("offenders"), "passed"
    )


def denial_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each draft into sentences and flag those that are purely denials."""
    return grounding.flag_denial_sentences(Warehouse(spark, data_dir)["narratives"])


def unsupported_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims in drafts that counts cannot support, ignoring denial sentences."""
    tables = Warehouse(spark, data_dir)
    sections = explode_sections(tables["datasets"], tables.sections)
    return grounding.unsupported_claims(
        tables["narratives"], sections, tables.claim_rules
    )


def grounding_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the numeric and claim checks into one verdict per draft."""
    tables = Warehouse(spark, data_dir)
    checked_drafts = _load_checked_drafts(tables, tables.claim_rules)
    return checked_drafts.select("draft_id", *SECTION_KEY, *grounding.VERDICT_COLUMNS)


def edited_text_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grounding verdict for each reviewer edit that would be published."""
    tables = Warehouse(spark, data_dir)
    edits = review.get_final_edits(load_reviews(tables).entries, tables.sections)
    checked_edits = grounding.check_texts(
        edits, _load_grounding_context(tables), tables.claim_rules
    )
    return checked_edits.select(*SECTION_KEY, *grounding.VERDICT_COLUMNS)


def number_traceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each number in the latest drafts of valid datasets to its evidence and source."""
    tables = Warehouse(spark, data_dir)
    drafts = review.get_latest_drafts(tables["narratives"], tables.sections)
    return grounding.trace_numbers_to_evidence(
        drafts, load_packets(tables, valid_only=True)
    )


def evidence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each section's evidence is cited in its latest draft."""
    tables = Warehouse(spark, data_dir)
    drafts = review.get_latest_drafts(tables["narratives"], tables.sections)
    return grounding.compute_evidence_coverage(drafts, load_packets(tables))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grounding and review pass rates per model and section."""
    tables = Warehouse(spark, data_dir)
    drafts = review.filter_usable_drafts(tables["narratives"], tables.sections)
    return grounding.build_model_scorecard(
        _load_checked_drafts(tables, tables.claim_rules),
        review.get_first_decisions(drafts, load_accepted_commands(tables)),
    )


def _load_grounding_context(tables: Warehouse) -> DataFrame:
    return grounding.select_grounding_context(load_packets(tables))


def _load_checked_drafts(tables: Warehouse, rules: Sequence[ClaimRule]) -> DataFrame:
    return grounding.judge_drafts(
        tables["narratives"], _load_grounding_context(tables), rules
    )
