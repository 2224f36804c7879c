"""Data quality checks on raw listing rows. Errors invalidate a dataset; warnings never block it."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from caseloom.functions.cells import count_commas, has_date_format
from caseloom.schema import CASE_ID, DOMAINS, OUTCOMES, TERMS, require_listing

ERROR, WARNING = "error", "warning"
FINDING_COLUMNS = ("check_name", "column_name", "severity")


class Check(NamedTuple):
    """A validation rule on one column. Emits ``finding`` when ``fails`` is true; null is a pass."""

    column: str
    severity: str
    fails: Column
    finding: Column


def get_applicable_checks(df: DataFrame, *severities: str) -> list[Check]:
    """Return the checks with the given severities, skipping optional columns absent from ``df``."""
    available_columns = set(df.columns)
    applicable = [
        check for check in _build_checks() if check.column in available_columns
    ]
    return [check for check in applicable if check.severity in severities]


def fails_any(checks: list[Check]) -> Column:
    """Return whether a row fails at least one of ``checks``. The result is never null."""
    return greatest(lit(False), *(check.fails for check in checks))


def failed_check_findings(checks: list[Check]) -> Column:
    """Return an array with one element per check: its finding if the row fails, otherwise null."""
    return array(*(check.finding for check in checks))


def explode_failed_checks(df: DataFrame, *severities: str) -> DataFrame:
    """Explode each row into one row per failed check, adding the finding's columns."""
    checks = get_applicable_checks(df, *severities)
    failures = df.filter(fails_any(checks)).select(
        "*", inline(failed_check_findings(checks))
    )
    return failures.filter("check_name is not null")


def invalid_cells(listing: DataFrame) -> DataFrame:
    """Return every cell that makes its dataset invalid, so that the sender can correct it."""
    cells = explode_failed_checks(require_listing(listing), ERROR)
    return cells.select(
        "row_order", "column_name", "dataset_id", "check_name", "cell_value"
    )


def count_findings_by_value(df: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Count errors and warnings per ``key``, check, column and out-of-domain ``bad_value``."""
    bad_value = when(col("check_name") == "domain", col("cell_value")).alias(
        "bad_value"
    )
    failures = explode_failed_checks(df, ERROR, WARNING)
    return failures.groupBy(key, *FINDING_COLUMNS, bad_value).agg(
        count("*").alias("n_rows")
    )


def summarize_findings(findings: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Roll up ``count_findings_by_value`` by key, check and column, concatenating bad values."""
    bad_values = array_join(sort_array(collect_list("bad_value")), "|")
    return findings.groupBy(key, *FINDING_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        when(count("bad_value") > 0, bad_values).alias("bad_values"),
    )


def find_empty_datasets(datasets: DataFrame, df: DataFrame) -> DataFrame:
    """Return an error finding for each registered dataset that has no rows in ``df``."""
    return datasets.join(
        df.select("dataset_id").distinct(), "dataset_id", "left_anti"
    ).select(
        "dataset_id",
        lit("no_rows").alias("check_name"),
        lit("").alias("column_name"),
        lit(ERROR).alias("severity"),
        lit(None).cast("string").alias("bad_value"),
        lit(0).cast("bigint").alias("n_rows"),
    )


def build_validation_report(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Summarize the findings per dataset, including an error for each empty registered dataset."""
    row_findings = count_findings_by_value(require_listing(listing))
    return summarize_findings(
        row_findings.union(find_empty_datasets(datasets, listing))
    )


def has_validation_error(listing: DataFrame) -> Column:
    """Return whether a row fails an error-level check, which makes its dataset invalid."""
    return fails_any(get_applicable_checks(require_listing(listing), ERROR))


def has_error(listing: DataFrame) -> Column:
    """Return the ``has_error`` aggregate: whether any row in a group has a validation error."""
    return bool_or(has_validation_error(listing)).alias("has_error")


def filter_error_free_datasets(
    datasets: DataFrame, group_flags: DataFrame
) -> DataFrame:
    """Return the registered datasets with rows in ``group_flags``, none flagged ``has_error``."""
    dataset_flags = group_flags.groupBy("dataset_id").agg(
        bool_or("has_error").alias("has_error")
    )
    return datasets.join(
        dataset_flags.filter("not has_error"), "dataset_id", "left_semi"
    )


def filter_valid_datasets(datasets: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the registered datasets eligible for analysis: non-empty and free of errors."""
    return filter_error_free_datasets(
        datasets, listing.groupBy("dataset_id").agg(has_error(listing))
    )


@cache
def _build_checks() -> list[Check]:
    def build_check(
        name: str, column: str, severity: str, failure_condition: Column
    ) -> Check:
        finding = struct(
            lit(name).alias("check_name"),
            lit(column).alias("column_name"),
            lit(severity).alias("severity"),
            col(column).alias("cell_value"),
        )
        return Check(
            column, severity, failure_condition, when(failure_condition, finding)
        )

    date = col("receivedate")
    return [
        build_check("null_id", CASE_ID, ERROR, isnull(CASE_ID)),
        build_check(
            "date_format",
            "receivedate",
            ERROR,
            date.isNotNull() & ~has_date_format(date),
        ),
        *(
            build_check("domain", column, ERROR, ~col(column).isin(*allowed))
            for column, allowed in DOMAINS.items()
        ),
        build_check(
            "token_mismatch",
            OUTCOMES,
            WARNING,
            count_commas(TERMS) != count_commas(OUTCOMES),
        ),
        *(
            build_check("missing_value", column, WARNING, isnull(column))
            for column in ("occurcountry", "patient_patientonsetage")
        ),
    ]
