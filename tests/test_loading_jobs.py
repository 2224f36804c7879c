"""Tests for the output, rerun and restart behaviour of the ingest, merge and analyze jobs."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseloom.plans import analyze, merge
from caseloom.schema import CASE_KEY, SchemaError
from tests.support import (
    to_csv_bytes,
    dataset_row,
    listing,
    report_row,
    table,
    values,
)


def make_deliveries(spark, *paths):
    rows = [
        {"delivery_id": n, "dataset_id": 1, "file_path": p}
        for n, p in enumerate(paths, 1)
    ]
    return table(spark, "deliveries", rows)


def test_merge_deduplicates_file_content_across_runs(
    spark, store, tmp_path, stop_before_commit
):
    followup = to_csv_bytes(
        [report_row(id="A", country="x"), report_row(id="B", country="y")]
    )
    contents = {
        "1.csv": followup,
        "2.csv": followup,
        "3.csv": to_csv_bytes([report_row(id="B")]),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    merge.seed_case_table(listing(spark, {"id": "A"}, {"id": "untouched"}), store)

    def run_merge(*paths):
        cases = merge.merge_deliveries(
            make_deliveries(spark, *paths), str(tmp_path), store
        )
        return values(cases, "safetyreportid", "change_type", "n_rows", "country")

    assert run_merge("1.csv") == [
        ("A", "updated", 2, "norland"),
        ("B", "inserted", 1, "y"),
    ]
    with stop_before_commit():
        run_merge(*contents)
    expected = [("A", "updated", 2, "norland"), ("B", "inserted", 2, "y")]
    assert run_merge(*contents) == run_merge(*contents) == expected
    assert store.read(merge.CASES).count() == 3


def test_merge_result_does_not_scan_unchanged_cases(spark, store, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        to_csv_bytes([report_row(id="A"), report_row(id="B")])
    )
    merge.seed_case_table(listing(spark, {"id": "A"}, {"id": "untouched"}), store)
    seed_files = list((tmp_path / "store" / merge.CASES.name).glob("*/*.parquet"))
    cases = merge.merge_deliveries(
        make_deliveries(spark, "1.csv"), str(tmp_path), store
    )
    for file in seed_files:
        file.write_text("spoiled on purpose, so that reading it would fail")
    changes = values(cases, "safetyreportid", "change_type")
    assert seed_files and changes == [("A", "updated"), ("B", "inserted")]


def test_analyze_overwrites_only_datasets_in_current_run(spark, store):
    def run_analyze(*rows):
        datasets = table(
            spark, "datasets", map(dataset_row, {row["dataset_id"] for row in rows})
        )
        return analyze.analyze_datasets(listing(spark, *rows), datasets, store)

    run_analyze(*({"dataset_id": dataset_id, "age": None} for dataset_id in (1, 2, 3)))
    summary = run_analyze(
        {"dataset_id": 1, "id": "new", "terms": None}, {"dataset_id": 2, "sex": "?"}
    )

    assert values(
        summary, "dataset_id", "status", "n_cases", "n_reactions", "n_evidence"
    ) == [
        (1, "analysed", 1, 0, 15),
        (2, "invalid", None, None, None),
    ]
    assert values(store.read(analyze.CASES), *CASE_KEY) == [(1, "new"), (3, "A")]
    assert values(store.read(analyze.REACTIONS), "dataset_id") == [3]
    assert values(store.read(analyze.COUNTERS), "dataset_id") == [1, 3]
    assert values(store.read(analyze.FINDINGS), "dataset_id", "check_name") == [
        (2, "domain"),
        (3, "missing_value"),
    ]


def test_analyze_raises_on_missing_required_column(spark, store):
    incomplete_df = listing(spark, {}).drop("serious")
    with pytest.raises(SchemaError, match="serious"):
        analyze.analyze_datasets(incomplete_df, table(spark, "datasets"), store)
