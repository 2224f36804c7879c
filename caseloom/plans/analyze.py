"""The analyze job: validate, normalize and aggregate loaded datasets or delivered files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from caseloom.functions.common import fill_null
from caseloom.operators.admission import as_listing, is_loaded
from caseloom.operators.cases import (
    CASE_ATTRIBUTES,
    build_case_records_with_counters,
    filter_rows_with_case_id,
    normalization_counters,
    build_reaction_table,
)
from caseloom.operators.evidence import (
    display_value,
    evidence_table,
    compute_listing_figures,
    with_evidence,
)
from caseloom.operators.groups import prepare_skew_join
from caseloom.operators.metrics import compute_report_figures
from caseloom.operators.validation import (
    ERROR,
    FINDING_COLUMNS,
    WARNING,
    count_findings_by_value,
    find_empty_datasets,
)
from caseloom.plans.ingest import DELIVERY, take_in_deliveries
from caseloom.schema import CASE_KEY, require_listing
from caseloom.session import run_concurrently
from caseloom.sources.scratch import materialize
from caseloom.sources.store import Store, Table

CHECKED_DATASETS = Table("checked_datasets", key=("dataset_id",))
FINDINGS = Table("findings", owner=CHECKED_DATASETS)
STATUSES = Table("dataset_statuses", key=("dataset_id",))
CASES = Table("cases", owner=STATUSES)
REACTIONS = Table("reactions", owner=STATUSES)
COUNTERS = Table("normalization_counters", owner=STATUSES)
EVIDENCE = Table("evidence", owner=STATUSES)

# Evidence included in the run summary.
HEADLINE_EVIDENCE_IDS = (
    "case.serious_pct",
    "case.period_start",
    "case.period_end",
    "react.top_reactions",
    "trend.monthly_cases",
)


def analyze_deliveries(deliveries: DataFrame, inbox: DataFrame | str) -> DataFrame:
    """Return each delivery's status with either its headline figures or its ``problem``."""
    ingested = take_in_deliveries(deliveries, inbox)
    loaded_ids = ingested.receipts.filter(is_loaded()).select(
        col(DELIVERY).alias("dataset_id")
    )
    figures = compute_listing_figures(
        as_listing(ingested.rows, DELIVERY), loaded_ids
    ).select(
        col("dataset_id").alias(DELIVERY),
        "total_cases",
        "serious_cases",
        "expedited_cases",
        "period_start",
        "period_end",
        display_value("react.top_reactions").alias("top_reactions"),
        display_value("trend.monthly_cases").alias("monthly_cases"),
    )
    receipts = ingested.receipts.select(
        DELIVERY, "dataset_id", "file_path", "status", "problem"
    )
    return receipts.join(figures, DELIVERY, "left")


def analyze_datasets(
    listing: DataFrame, datasets: DataFrame, store: Store
) -> DataFrame:
    """Store findings for every dataset and results for the valid ones; return their summary.

    A run overwrites all stored output for its datasets and leaves other datasets unchanged. The
    listing is scanned three times: for cases, findings and reactions.
    """
    row_findings = count_findings_by_value(require_listing(listing))
    (records, row_counts), row_findings = run_concurrently(
        store.spark,
        partial(_build_case_records_and_row_counts, listing),
        partial(materialize, row_findings),
    )
    all_findings = row_findings.union(find_empty_datasets(datasets, row_counts))
    checked_ids = (
        row_counts.select("dataset_id").union(datasets.select("dataset_id")).distinct()
    )
    with store.commit() as commit:
        findings, _ = commit.write_all(
            {FINDINGS: all_findings, CHECKED_DATASETS: checked_ids}
        )
        statuses = commit.write(STATUSES, _compute_statuses(datasets, findings))
        valid_datasets = statuses.filter(col("status") == "analysed")
        join_valid = prepare_skew_join(
            valid_datasets.select("dataset_id"),
            ["dataset_id"],
            row_counts,
            ["row_order"],
        )
        case_rows = filter_rows_with_case_id(records).select(
            *CASE_KEY, "row_order", *CASE_ATTRIBUTES
        )
        cases, reactions, _ = commit.write_all(
            {
                CASES: join_valid(case_rows, "left_semi"),
                REACTIONS: build_reaction_table(join_valid(listing, "left_semi")),
                COUNTERS: normalization_counters(records).join(
                    valid_datasets, "dataset_id", "left_semi"
                ),
            }
        )
        figures = compute_report_figures(valid_datasets, cases, reactions)
        commit.write(EVIDENCE, evidence_table(with_evidence(figures)))
    return read_stored_summary(datasets, store)


def read_stored_summary(datasets: DataFrame, store: Store) -> DataFrame:
    """Read the stored status, row counts and headline evidence for each of ``datasets``."""
    display_col = col("display_value")
    headline_aggs = [
        F.max(when(col("evidence_id") == evidence_id, display_col)).alias(
            evidence_id.partition(".")[2]
        )
        for evidence_id in HEADLINE_EVIDENCE_IDS
    ]
    aggs_by_table = {
        CASES: [count("*").alias("n_cases")],
        REACTIONS: [count("*").alias("n_reactions")],
        EVIDENCE: [count("*").alias("n_evidence"), *headline_aggs],
    }
    summary = store.read(STATUSES, matching=datasets.select("dataset_id")).drop(
        "source_sha256"
    )
    for table, aggs in aggs_by_table.items():
        per_dataset = store.read(table).groupBy("dataset_id").agg(*aggs)
        summary = summary.join(per_dataset, "dataset_id", "left")
    is_analyzed = col("status") == "analysed"
    return summary.withColumn(
        "n_reactions", when(is_analyzed, fill_null("n_reactions", 0))
    )


def _build_case_records_and_row_counts(
    listing: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Materialize one record per case and the row count ``n`` of each dataset."""
    records = materialize(build_case_records_with_counters(listing))
    return records, materialize(
        records.groupBy("dataset_id").agg(F.sum("n_rows").alias("n"))
    )


def _compute_statuses(datasets: DataFrame, findings: DataFrame) -> DataFrame:
    failed_checks = findings.select("dataset_id", *FINDING_COLUMNS).distinct()
    counts = failed_checks.groupBy("dataset_id").agg(
        count_if(col("severity") == ERROR).alias("n_errors"),
        count_if(col("severity") == WARNING).alias("n_warnings"),
    )
    status = when(col("n_errors") > 0, "invalid").otherwise("analysed")
    return (
        datasets.join(counts, "dataset_id", "left")
        .select(
            "dataset_id",
            status.alias("status"),
            "n_errors",
            "n_warnings",
            "source_sha256",
        )
        .fillna(0)
    )
