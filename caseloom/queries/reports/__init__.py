"""Queries that render, generate and publish reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators import rendering
from caseloom.operators.cases import build_case_listing
from caseloom.operators.evidence import compute_listing_figures, filter_to_data_lock
from caseloom.operators.groups import salted_semi_join
from caseloom.operators.review import open_sections, apply_review_gate
from caseloom.plans import evaluate
from caseloom.plans import review as review_job
from caseloom.queries.evidence import load_dossiers
from caseloom.queries.review import load_reviews
from caseloom.session import run_concurrently
from caseloom.sources.models import (
    ModelConfig,
    load_configured_model,
    create_replay_model,
)
from caseloom.sources.review_files import write_state_files
from caseloom.sources.scratch import materialize, new_scratch_path
from caseloom.sources.store import create_scratch_store
from caseloom.sources.warehouse import Warehouse

# Default manifest timestamp, fixed so that results are reproducible.
GENERATED_AT = "2026-07-01T00:00:00+00:00"


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each report's eight count and trend tables as Markdown lines."""
    tables = Warehouse(spark, data_dir)
    return rendering.render_report_tables(
        compute_listing_figures(tables.listing, tables["datasets"])
    )


def case_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each report's complete case index as Markdown lines."""
    tables = Warehouse(spark, data_dir)
    cases = salted_semi_join(
        build_case_listing(tables.listing),
        tables["datasets"],
        ["dataset_id"],
        "case_no",
    )
    return rendering.render_case_index_lines(cases, tables["datasets"])
