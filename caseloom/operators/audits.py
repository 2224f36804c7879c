"""Data quality audits for information that normalization drops or distorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    sha2,
    size,
    struct,
    substring,
    when,
)

from caseloom.functions import cells, display
from caseloom.functions.common import explode_key_values, fill_null
from caseloom.operators.cases import filter_rows_with_case_id
from caseloom.operators.groups import with_row_number, salted_semi_join
from caseloom.schema import CASE_ID, CASE_KEY, CRITERIA_COLUMNS, OUTCOMES, TERMS

# Raw columns checked for conflicts between a case's first row and its follow-ups.
COMPARED_COLUMNS = (
    "serious",
    "fulfillexpeditecriteria",
    "patient_patientsex",
    "patient_patientonsetage",
    "occurcountry",
    "primarysource_qualification",
)

# Output column names for the per-criterion counts, in the order of CRITERIA_COLUMNS.
CRITERIA_COUNT_COLUMNS = (
    "n_death",
    "n_life_threatening",
    "n_hospitalization",
    "n_disabling",
    "n_congenital",
    "n_other",
)


def find_followup_conflicts(listing: DataFrame) -> DataFrame:
    """Find attributes that follow-up rows fill in or contradict, which the case table ignores."""
    aggregations = [
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    variants = (
        filter_rows_with_case_id(listing)
        .withColumns({"n": lit(1), "first": col("row_order"), "last": col("row_order")})
        .groupBy(*CASE_KEY, *COMPARED_COLUMNS)
        .agg(*aggregations)
    )
    conflicting_cases = variants.groupBy(*CASE_KEY).count().filter("count > 1")
    columns = {name: col(name) for name in COMPARED_COLUMNS}
    unpivoted = explode_key_values(columns, "column_name", "value")
    n_non_null = when(isnotnull("value"), col("n")).otherwise(0)
    return (
        salted_semi_join(variants, conflicting_cases, CASE_KEY, salt_by="first")
        .select(*CASE_KEY, "n", "first", "last", unpivoted)
        .groupBy(*CASE_KEY, "column_name", "value")
        .agg(*aggregations)
        .groupBy(*CASE_KEY, "column_name")
        .agg(
            min_by("value", "first").alias("kept_value"),
            max_by("value", when(isnotnull("value"), col("last"))).alias(
                "latest_value"
            ),
            (F.sum(n_non_null) - min_by(n_non_null, "first")).alias("n_differing"),
        )
        .filter("n_differing > 0")
    )


def find_split_term_candidates(
    listing: DataFrame, min_occurrences: int = 3
) -> DataFrame:
    """Find adjacent term pairs that are likely a single term split on an embedded comma.

    A pair qualifies if the right term follows the left at least 50% of the time, and at least 90%
    of those rows have fewer outcomes than terms.
    """
    adjacent_terms = arrays_zip(
        col("terms").alias("left_term"),
        F.slice("terms", 2, size("terms")).alias("right_term"),
    )
    has_missing_outcomes = size("terms") > size(cells.split_comma_separated(OUTCOMES))
    pair_counts = (
        listing.withColumn("terms", cells.split_comma_separated(TERMS))
        .withColumn("is_short", has_missing_outcomes)
        .select("is_short", inline(adjacent_terms))
        .groupBy("left_term", "right_term")
        .agg(count("*").alias("n_adjacent"), count_if("is_short").alias("n_short"))
    )
    n_adjacent = col("n_adjacent")
    is_candidate = (
        isnotnull("right_term")
        & (n_adjacent >= min_occurrences)
        & (10 * col("n_short") >= 9 * n_adjacent)
    )
    candidates = collect_list(
        when(is_candidate, struct("right_term", "n_adjacent", "n_short"))
    )
    return (
        pair_counts.groupBy("left_term")
        .agg(F.sum("n_adjacent").alias("n_left"), candidates.alias("suspects"))
        .select("left_term", inline("suspects"), "n_left")
        .filter(2 * n_adjacent >= col("n_left"))
    )


def audit_expedited_cases(listing: DataFrame) -> DataFrame:
    """Count cases and their recorded criteria by seriousness and expedited (15-day) status.

    ``n_fatal_unflagged`` counts cases with a fatal reaction whose death criterion is not set.
    """
    available_columns = set(listing.columns)
    criteria_flags = [
        (
            fill_null(col(column) == "yes", False)
            if column in available_columns
            else lit(False)
        ).alias(name)
        for column, name in zip(CRITERIA_COLUMNS, CRITERIA_COUNT_COLUMNS)
    ]
    assessment = struct(
        cells.seriousness(col("serious")).alias("seriousness"),
        cells.expedited(col("fulfillexpeditecriteria")).alias("expedited"),
        *criteria_flags,
    )
    paired_outcomes = F.slice(
        cells.split_comma_separated(OUTCOMES),
        1,
        size(cells.split_comma_separated(TERMS)),
    )
    is_fatal = col(OUTCOMES).contains("fatal") & array_contains(
        paired_outcomes, "fatal"
    )
    return (
        filter_rows_with_case_id(listing)
        .select(
            *CASE_KEY,
            "row_order",
            assessment.alias("assessment"),
            is_fatal.alias("fatal"),
        )
        .groupBy(*CASE_KEY)
        .agg(
            min_by("assessment", "row_order").alias("first"),
            bool_or("fatal").alias("fatal"),
        )
        .select("dataset_id", "first.*", "fatal")
        .groupBy("dataset_id", "seriousness", "expedited")
        .agg(
            count("*").alias("n_cases"),
            *(count_if(name).alias(name) for name in CRITERIA_COUNT_COLUMNS),
            count_if(~greatest(*CRITERIA_COUNT_COLUMNS)).alias("n_no_criterion"),
            count_if(col("fatal") & ~col("n_death")).alias("n_fatal_unflagged"),
        )
    )


def sample_cases_for_audit(
    cases: DataFrame, salt: str, one_in_n: int = 20
) -> DataFrame:
    """Sample 1 in ``one_in_n`` cases, stratified by dataset and seriousness.

    Each stratum contributes at least one case. Cases are selected in order of a salted hash of
    their id, so an auditor can reproduce the sample.
    """
    stratum_key = ["dataset_id", "seriousness"]
    hashed_cases = cases.select(
        *stratum_key,
        CASE_ID,
        sha2(display.text(f"{salt}:", col(CASE_ID)), 256).alias("lot"),
    )
    hash_prefix = substring("lot", 1, 3)
    ranked = with_row_number(
        hashed_cases,
        stratum_key,
        ["lot", CASE_ID],
        hash_prefix,
        "draw_no",
        size="stratum_size",
    )
    return ranked.filter((col("draw_no") - 1) * one_in_n < col("stratum_size")).select(
        *CASE_KEY, "seriousness", "draw_no", "stratum_size"
    )
