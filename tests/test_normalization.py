"""Tests for value normalization, validation and counts on small, hand-checkable inputs."""

from __future__ import annotations

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from caseloom.functions import cells, display
from caseloom.operators import cases, metrics, validation
from caseloom.operators.evidence import build_dossiers, evidence_table
from caseloom.queries.evidence import evidence_drift
from caseloom.schema import CRITERIA_COLUMNS, SchemaError
from tests.support import to_multiset, dataset_row, listing, table, values

AGE_BAND_CASES = {
    "0-17": ["17.9 year", "-3 year", "6 month", "1 day", "939 week", "6574 day"],
    "18-64": [
        "18 year",
        "64.9 year",
        "216 month",
        "940 WEEK",
        "6575 day",
        "1.8e1 year",
    ],
    "65-74": ["65 year", "74.9 year"],
    "75-84": ["75 year", "84.9 year"],
    "85+": ["85 year", "104 year"],
    "unknown": [
        *("40 800", "40 years"),
        *("5d year", "NaN year", "Infinity year", "0x1p3 year", " year"),
    ],
}

# Maps each raw value to (parsed date, whether it passes format validation).
DATE_CASES = {
    "20250115": (datetime.date(2025, 1, 15), True),
    "\xa020240229\n": (datetime.date(2024, 2, 29), True),
    "00010101": (datetime.date(1, 1, 1), False),
    "20250230": (None, True),
    "20250115.0": (None, True),
    "+20250115": (None, True),
    "99999999.9": (None, True),
    "00000101": (None, False),
    "2025-01-15": (None, False),
    " 2025011": (None, False),
    "100000000": (None, False),
    "\N{FULLWIDTH DIGIT TWO}0250115": (None, False),
    "": (None, False),
}


def test_assigns_age_bands(spark):
    ages = [
        (band, *age.split(" "))
        for band, examples in AGE_BAND_CASES.items()
        for age in examples
    ]
    df = spark.createDataFrame(ages, "band string, age string, unit string")
    assert df.filter(
        cells.age_bucket(cells.age_in_years("age", "unit")) != df.band
    ).isEmpty()


def test_parses_and_validates_dates(spark):
    df = spark.createDataFrame(
        [(raw_value,) for raw_value in DATE_CASES], "cell string"
    )
    parsed = df.select(
        "cell", cells.parse_date(df.cell), cells.has_date_format(df.cell)
    )
    assert {
        raw_value: tuple(result) for raw_value, *result in parsed.collect()
    } == DATE_CASES


def test_percentage_rounding_matches_python_float_formatting(spark):
    ratios = spark.range(1, 401).selectExpr(
        "id as whole", "explode(sequence(0, id)) as part"
    )
    formatted = ratios.withColumn(
        "text", display.format_percentage(col("part"), col("whole"))
    )
    assert all(
        text == f"{100 * part / whole:.1f}"
        for whole, part, text in to_multiset(formatted)
    )


def test_case_uses_first_row_attributes_and_reactions_from_all_rows(spark):
    df = listing(
        spark,
        {"sex": None, "date": None, "terms": "B, ,A,", "outcomes": ",fatal"},
        {"serious": "not serious ", "terms": "C,A", "outcomes": "x,y,surplus"},
        {"id": None, "terms": "D", "outcomes": None},
    ).orderBy(desc("row_order"))
    assert values(cases.build_case_listing(df)) == [
        (
            1,
            "A",
            1,
            "unknown",
            "serious",
            "yes",
            "unknown",
            "18-64",
            "norland",
            "B; A; C",
        )
    ]
    assert values(cases.build_reaction_table(df), "term", "outcome", "seriousness") == [
        ("A", "unknown", "serious"),
        ("A", "y", "not_serious"),
        ("B", "fatal", "serious"),
        ("C", "x", "not_serious"),
        ("D", "unknown", "serious"),
    ]


def test_trend_skips_empty_months(spark):
    dates = ["20241231", "20250301", "20250331", "20250302", "20250401"]
    df = listing(spark, *({"id": date, "date": date} for date in dates))
    assert values(
        metrics.compute_monthly_trend(cases.case_table(df)).drop("dataset_id")
    ) == [
        ("2024-12", 1, 1),
        ("2025-03", 3, 2),
        ("2025-04", 1, -2),
    ]


def test_evidence_uses_thousands_separators_and_includes_all_outcomes(spark):
    rows = [
        {"id": str(n), "terms": f"T{n % 12:02}", "outcomes": f"o{n % 12:02}"}
        for n in range(1024)
    ]
    rows[0] |= {"serious": "not serious", "date": "20241227"}
    dossiers = build_dossiers(
        listing(spark, *rows), table(spark, "datasets", [dataset_row()])
    )
    formatted = dict(values(evidence_table(dossiers), "evidence_id", "display_value"))
    assert (formatted["case.total_cases"], formatted["case.serious_pct"]) == (
        "1,024",
        "99.9%",
    )
    assert formatted["trend.monthly_cases"] == "2024-12: 1 (+1), 2025-01: 1,023 (+1022)"
    assert formatted["react.top_reactions"].endswith("T08 (85), T09 (85)")
    assert formatted["react.outcome_counts"].count(":") == 12


def test_validation_error_excludes_only_affected_dataset(spark):
    invalid_rows = [
        {"id": None},
        {"serious": "non-serious"},
        {"seriousnessdeath": "YES"},
    ]
    invalid_rows.append({"date": "soon"})
    warning_row = {"terms": "A,B", "country": None}
    df = listing(
        spark,
        *(
            row | {"dataset_id": n}
            for n, row in enumerate([warning_row, *invalid_rows])
        ),
    )
    datasets = table(spark, "datasets", map(dataset_row, range(6)))
    assert values(validation.filter_valid_datasets(datasets, df), "dataset_id") == [0]
    assert values(
        validation.build_validation_report(df, datasets), "dataset_id", "check_name"
    ) == [
        (0, "missing_value"),
        (0, "token_mismatch"),
        (1, "null_id"),
        (2, "domain"),
        (3, "domain"),
        (4, "date_format"),
        (5, "no_rows"),
    ]


def test_only_criteria_columns_are_optional(spark):
    df = listing(spark, {})
    datasets = table(spark, "datasets")
    assert validation.build_validation_report(
        df.drop(*CRITERIA_COLUMNS), datasets
    ).isEmpty()
    with pytest.raises(SchemaError, match="serious, receivedate"):
        validation.build_validation_report(df.drop("receivedate", "serious"), datasets)
