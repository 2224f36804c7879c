"""The evaluate job: check a directory of published reports against the current listing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from caseloom.config import ReportConfig
from caseloom.operators import evaluation
from caseloom.operators.evidence import build_dossiers
from caseloom.operators.groups import (
    skew_join_by_size,
    count_rows_per_key,
    disable_broadcast,
)
from caseloom.sources.report_files import read_reports
from caseloom.sources.scratch import materialize
from caseloom.sources.store import Store, Table
from caseloom.standard import REQUIRED_MENTIONS

SCORES = Table("report_scores", key=("dataset_id",))
FINDINGS = Table("report_findings", owner=SCORES)
TOTALS = Table("evaluation_totals")


def evaluate_reports(
    reports_dir: str,
    listing: DataFrame,
    datasets: DataFrame,
    config: ReportConfig,
    store: Store,
    required_mentions: Mapping[str, Sequence[str]] = REQUIRED_MENTIONS,
) -> DataFrame:
    """Evaluate the reports for ``datasets`` in ``reports_dir`` and return their scores.

    Figures and text come from the published files, which are never modified. For a multi-file
    report, only the first and last files are read. Only datasets with a report are analyzed. Each
    run overwrites these reports' ``SCORES`` and ``FINDINGS`` and appends one row to ``TOTALS``.
    """
    files = read_reports(datasets, reports_dir, ends_only=True)
    parsed_reports = materialize(evaluation.parse_reports(files, config.sections))
    join_keys = ["dataset_id"]
    published_datasets = datasets.join(disable_broadcast(parsed_reports), join_keys)
    row_counts = count_rows_per_key(listing, join_keys)
    rows = skew_join_by_size(
        listing,
        parsed_reports[join_keys],
        join_keys,
        row_counts,
        ["row_order"],
        "left_semi",
    )
    dossiers = build_dossiers(rows, published_datasets)
    reports = materialize(dossiers.select(*published_datasets.columns, "evidence"))
    with store.commit() as commit:
        findings = commit.write(
            FINDINGS, evaluation.report_findings(reports, config, required_mentions)
        )
        scores = commit.write(SCORES, evaluation.report_scores(reports, findings))
        totals = evaluation.aggregate_scores(scores)
        commit.write(TOTALS, totals.select(lit(commit.number).alias("run_no"), "*"))
    return scores
