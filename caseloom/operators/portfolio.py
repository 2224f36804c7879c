"""Cross-dataset analyses: per product over time, and across all products.

These tables are for analysts and are not included in any report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    format_string,
    grouping_id,
    isnull,
    lag,
    lead,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    substring,
    to_date,
    try_divide,
    when,
    year,
)

from caseloom.functions.cells import parse_date
from caseloom.functions.common import fill_unknown
from caseloom.operators.cases import (
    filter_rows_with_case_id,
    explode_terms,
    collect_term_sets,
)
from caseloom.operators.groups import (
    first_row_per_group,
    with_row_number,
    position_block,
    with_running_total,
    salted_join,
)
from caseloom.operators.metrics import is_expedited, is_serious
from caseloom.schema import CASE_ID
from caseloom.sources.scratch import materialize

PRODUCT_CASE_KEY = ["product_name", CASE_ID]


def with_product(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``product_name`` to the listing, keeping only rows from registered datasets."""
    return salted_join(
        listing, datasets.select("dataset_id", "product_name"), ["dataset_id"]
    )


def compute_product_monthly_volume(
    listing: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Count new cases per product and calendar month, with zero-filled gaps and running totals.

    Cases are deduplicated across periods. The windows run over monthly counts, so their
    partition size is bounded by the number of months.
    """
    received_date = col("received_date")
    monthly_window = Window.partitionBy("product_name").orderBy("month")
    month_range = sequence(
        "month", coalesce(lead("month").over(monthly_window) - 1, "month")
    )
    monthly_counts = (
        first_row_per_group(
            with_product(filter_rows_with_case_id(listing), datasets),
            PRODUCT_CASE_KEY,
            ["row_order"],
        )
        .withColumn("received_date", parse_date(col("receivedate")))
        .groupBy(
            "product_name",
            (year(received_date) * 12 + F.month(received_date) - 1).alias("month"),
        )
        .agg(count(received_date).alias("n_cases"))
        .filter("n_cases > 0")
    )
    gap_filled = (
        monthly_counts.withColumn("months", month_range)
        .select("product_name", "n_cases", posexplode("months").alias("gap", "month"))
        .withColumn("n_cases", when(col("gap") == 0, col("n_cases")).otherwise(0))
    )
    month = col("month")
    return gap_filled.select(
        "product_name",
        format_string("%04d-%02d", floor(month / 12), month % 12 + 1).alias(
            "year_month"
        ),
        "n_cases",
        (col("n_cases") - lag("n_cases", 1, 0).over(monthly_window)).alias("delta"),
        F.sum("n_cases")
        .over(monthly_window.rowsBetween(-11, 0))
        .alias("last_12_months"),
        F.sum("n_cases").over(monthly_window).alias("cumulative_cases"),
    )


def compare_periods(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Compare each period's term counts with the product's previous and cumulative counts."""
    periods = with_row_number(
        datasets.select("dataset_id", "product_name", "locked_at"),
        ["product_name"],
        ["locked_at", "dataset_id"],
        to_date("locked_at"),
        "period_no",
    )
    periods = materialize(periods.select("dataset_id", "product_name", "period_no"))

    # Emit each count twice: as the current count of its period and the previous count of the next.
    exploded_counts = (
        explode_terms(listing)
        .groupBy("dataset_id", "term")
        .count()
        .join(periods, "dataset_id")
        .withColumn("ahead", explode(lit([0, 1])))
    )
    n_previous = F.sum(col("count") * col("ahead"))
    counts = exploded_counts.groupBy(
        "product_name", "term", (col("period_no") + col("ahead")).alias("period_no")
    ).agg(
        (F.sum("count") - n_previous).alias("n_reactions"),
        n_previous.alias("n_previous"),
    )
    cumulative_counts = with_running_total(
        counts,
        ["product_name", "term"],
        ["period_no"],
        position_block("period_no"),
        col("n_reactions"),
        "n_cumulative",
    )
    return cumulative_counts.join(periods, ["product_name", "period_no"]).select(
        "dataset_id",
        "term",
        "n_reactions",
        when(col("period_no") > 1, col("n_previous")).alias("n_previous"),
        "n_cumulative",
        (col("n_cumulative") == col("n_reactions")).alias("is_new"),
    )


def build_case_cube(cases: DataFrame) -> DataFrame:
    """Count cases by receipt year, age band, sex and country, with every subtotal.

    Cases are pre-aggregated at the finest grain, so the cube's 16x row expansion applies to the
    aggregates rather than to individual cases.
    """
    dimensions = {
        "received_year": fill_unknown(
            substring(col("received_date").cast("string"), 1, 4)
        ),
        "age_bucket": col("age_bucket"),
        "sex": fill_unknown(lower("sex")),
        "country": fill_unknown("country"),
    }
    measures = {
        "n_cases": count("*"),
        "n_serious": count_if(is_serious()),
        "n_expedited": count_if(is_expedited()),
    }
    return (
        cases.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .fillna("all")
        .select("summed_over", *dimensions, *measures)
    )


def compute_reporting_ratios(
    listing: DataFrame, datasets: DataFrame, min_cases: int = 3
) -> DataFrame:
    """Compute the 2x2 contingency table, PRR and ROR per product and term against other products.

    Counts are of distinct (product, case) pairs with at least one term.
    """
    # Append a null term to each case so that one aggregation also yields the marginal totals.
    product_cases = collect_term_sets(
        with_product(filter_rows_with_case_id(listing), datasets), PRODUCT_CASE_KEY
    )
    counts = materialize(
        product_cases.filter(size("terms") > 0)
        .select("product_name", explode(array_append("terms", None)).alias("term"))
        .groupBy("product_name", "term")
        .agg(count("*").alias("n_both"))
    )
    product_totals = counts.filter(isnull("term")).select(
        "product_name", col("n_both").alias("n_product")
    )
    term_totals = counts.groupBy("term").agg(F.sum("n_both").alias("n_term"))
    grand_total = product_totals.agg(F.sum("n_product")).scalar()

    contingency_cells = {
        "n_product_only": col("n_product") - col("n_both"),
        "n_term_only": col("n_term") - col("n_both"),
        "n_neither": grand_total - col("n_product") - col("n_term") + col("n_both"),
    }
    a, b, c, d = (col(name).cast("double") for name in ("n_both", *contingency_cells))
    return (
        counts.filter(col("n_both") >= min_cases)
        .join(term_totals, "term")
        .join(product_totals, "product_name")
        .withColumns(contingency_cells)
        .select(
            "product_name",
            "term",
            "n_both",
            *contingency_cells,
            when(c > 0, (a / (a + b)) / (c / (c + d))).alias("prr"),
            try_divide(a * d, b * c).alias("ror"),
        )
    )
