"""Tests that streaming job output is independent of arrival order, batching and restarts."""

from __future__ import annotations

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from caseloom.sources.warehouse import Warehouse
from caseloom.streaming import cases, intake, jobs, review
from caseloom.streaming.runtime import replay
from tests.support import (
    listing,
    spoiled,
    values,
)

# Maps each job name to a function that reads its final result from the store.
RESULT_READERS = {
    "validation": intake.get_dataset_validity,
    "case_table": lambda store: store.read(cases.CASES).drop(
        "country_source", "qualification"
    ),
    "monthly_cases": cases.monthly_cases,
    "expedited_alerts": lambda store: store.read(cases.ALERTS),
    "top_reactions": cases.get_quarterly_top_terms,
    "review_state": review.get_review_entries,
    "grounding": review.get_section_verdicts,
    "overdue_reviews": review.get_overdue_drafts,
}


def test_late_arriving_first_row_removes_case_from_previously_assigned_month(
    spark, store
):
    df = listing(
        spark, {"row_order": 9, "date": "20250301"}, {"row_order": 2, "expedited": "no"}
    )
    cases.maintain_monthly_cases(replay(df.coalesce(1), batches=2), store).catch_up()
    assert store.has_batch(1)
    assert values(cases.monthly_cases(store)) == [(1, "2025-01", 1, 1, 0)]


def test_repeated_month_changes_update_counts_without_reading_stored_tables(
    spark, store, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))

    def append_and_process(*rows: dict) -> list[int]:
        listing(spark, *rows).write.parquet(warehouse.path("line_listing"), "append")
        [query] = cases.maintain_monthly_cases(
            warehouse.stream("line_listing", 99), store
        ).catch_up()
        return [state.numRowsUpdated for state in query.lastProgress.stateOperators]

    append_and_process(*({"id": str(n), "row_order": 9} for n in range(200)))
    for row_order, date in (2, "20250301"), (-5, "20250401"):
        with spoiled(tmp_path):
            assert append_and_process(
                {"id": "0", "row_order": row_order, "date": date}
            ) == [2, 1, 1, 1]
    counts = values(store.read(cases.MONTHLY_COUNTS), "year_month", "n_cases")
    assert counts == [("2025-01", 199), ("2025-03", 0), ("2025-04", 1)]


def test_chained_streaming_aggregations_require_opt_in(spark, store):
    job = cases.maintain_monthly_cases(replay(listing(spark, {})), store)
    with pytest.raises(AnalysisException, match="correctness"):
        replace(job, chains_aggregates=False).catch_up()


def test_quarantined_row_is_stored_once_with_all_failed_checks(spark, store):
    df = listing(spark, {"age": None}, {"id": None, "sex": "f"})
    intake.validate_rows(replay(df), store).catch_up()
    assert values(store.read(intake.ACCEPTED_ROWS), "row_order") == [1]
    failures = values(
        store.read(intake.QUARANTINED_ROWS), "row_order", "failed_checks.check_name"
    )
    assert failures == [(2, ["null_id", "domain"])]
