"""Exact counts over the case table and the reaction table, per dataset."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    lower,
    min_by,
    posexplode,
    rank,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from caseloom.functions import display
from caseloom.functions.cells import year_month
from caseloom.functions.common import explode_key_values, fill_unknown
from caseloom.operators.groups import PART, top_k_per_group
from caseloom.schema import CASE_ID, UNKNOWN
from caseloom.session import repartition_evenly

TOP_TERMS = 10

CASE_DIMENSIONS = (
    "age_group",
    "sex",
    "country",
    "reporter_qualification",
    "month",
    "seriousness",
    "expedited",
)
DIMENSIONS = (*CASE_DIMENSIONS, "outcome", "term", "serious_term")


def is_serious() -> Column:
    """Return whether a case or reaction row is serious."""
    return col("seriousness") == "serious"


def is_expedited() -> Column:
    """Return whether a case or reaction row falls under 15-day reporting."""
    return col("expedited") == "yes"


def demographic_labels() -> dict[str, Column]:
    """Map each demographic dimension to its label expression."""
    return {
        "age_group": col("age_bucket"),
        "sex": fill_unknown(lower("sex")),
        "country": fill_unknown("country"),
        "reporter_qualification": fill_unknown("qualification"),
    }


def case_labels() -> dict[str, Column]:
    """Map each of ``CASE_DIMENSIONS`` to its label expression. Null labels are not counted."""
    return {
        **demographic_labels(),
        "month": year_month(col("received_date")),
        "seriousness": col("seriousness"),
        "expedited": col("expedited"),
    }


def compute_case_totals(cases: DataFrame, datasets: DataFrame) -> DataFrame:
    """Compute each dataset's case totals, percentage of serious cases and reporting period."""
    totals = cases.groupBy("dataset_id").agg(
        count("*").alias("total_cases"),
        count_if(is_serious()).alias("serious_cases"),
        count_if(col("seriousness") == "not_serious").alias("not_serious_cases"),
        count_if(is_expedited()).alias("expedited_cases"),
        F.min("received_date").alias("period_start"),
        F.max("received_date").alias("period_end"),
    )
    serious_pct = display.format_percentage(
        col("serious_cases"), col("total_cases")
    ).cast("double")
    return (
        datasets.select("dataset_id")
        .join(totals, "dataset_id", "left")
        .fillna(0)
        .select(
            "dataset_id",
            "total_cases",
            "serious_cases",
            "not_serious_cases",
            "expedited_cases",
            serious_pct.alias("serious_pct"),
            "period_start",
            "period_end",
        )
    )


def compute_case_distributions(cases: DataFrame) -> DataFrame:
    """Compute ranked case counts by age band, sex, country and reporter in one pass."""
    counts = (
        cases.select(
            "dataset_id", explode_key_values(demographic_labels(), "dimension", "label")
        )
        .groupBy("dataset_id", "dimension", "label")
        .agg(count("*").alias("n_cases"))
    )
    rank_window = Window.partitionBy("dataset_id", "dimension").orderBy(
        desc("n_cases"), "label"
    )
    return counts.withColumn("rank_no", row_number().over(rank_window))


def compute_outcome_distribution(reactions: DataFrame) -> DataFrame:
    """Compute ranked reaction counts by outcome."""
    counts = reactions.groupBy("dataset_id", "outcome").agg(
        count("*").alias("n_reactions")
    )
    rank_window = Window.partitionBy("dataset_id").orderBy(
        desc("n_reactions"), "outcome"
    )
    return counts.withColumn("rank_no", row_number().over(rank_window))


def get_top_terms(
    counts: DataFrame, group_cols: list[str], k: int = TOP_TERMS
) -> DataFrame:
    """Return each group's top ``k`` terms by ``n_reactions``, breaking ties by code point."""
    ranked = top_k_per_group(counts, group_cols, [desc("n_reactions"), "term"], k)
    return ranked.select(*group_cols, "rank_no", "term", "n_reactions")


def top_reactions(reactions: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return each dataset's ``k`` most reported terms, counting every occurrence."""
    counts = reactions.groupBy("dataset_id", "term").agg(
        count("*").alias("n_reactions")
    )
    return get_top_terms(counts, ["dataset_id"], k)


def top_serious_reactions(reactions: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return each dataset's ``k`` most reported terms among the rows marked serious."""
    return top_reactions(reactions.filter(is_serious()), k)


def tabulate_reactions(reactions: DataFrame) -> DataFrame:
    """Count reactions (total and by seriousness), fatal outcomes and distinct cases per term."""
    return reactions.groupBy("dataset_id", "term").agg(
        count("*").alias("n_reactions"),
        count_if(is_serious()).alias("n_serious"),
        count_if(col("seriousness") == "not_serious").alias("n_not_serious"),
        count_if(col("seriousness") == UNKNOWN).alias("n_unknown"),
        count_if(col("outcome") == "fatal").alias("n_fatal"),
        count_distinct(CASE_ID).alias("n_cases"),
        F.min("received_date").alias("first_received"),
    )


def compute_monthly_trend(cases: DataFrame) -> DataFrame:
    """Count dated cases per month, with the change from the previous month that has cases."""
    counts = (
        cases.groupBy(
            "dataset_id", year_month(col("received_date")).alias("year_month")
        )
        .agg(count("received_date").alias("n_cases"))
        .filter("n_cases > 0")
    )
    previous_count = lag("n_cases", 1, 0).over(_monthly_window())
    return counts.withColumn("delta", col("n_cases") - previous_count)


def compute_trend_highlights(trend: DataFrame) -> DataFrame:
    """Find the months with the fewest and most cases and the largest increase and decrease.

    Ties resolve to the earliest month.
    """
    has_previous_month = row_number().over(_monthly_window()) > 1
    n_cases = col("n_cases")
    change = col("change")
    rise = when(change > 0, change)
    fall = when(change < 0, change)

    def argmin_month(value: Column) -> Column:
        return min_by(
            "year_month", when(value.isNotNull(), struct(value, "year_month"))
        )

    return (
        trend.withColumn("change", when(has_previous_month, col("delta")))
        .groupBy("dataset_id")
        .agg(
            argmin_month(n_cases).alias("lowest_month"),
            F.min(n_cases).alias("lowest_cases"),
            argmin_month(-n_cases).alias("highest_month"),
            F.max(n_cases).alias("highest_cases"),
            argmin_month(-rise).alias("rise_month"),
            F.max(rise).alias("rise"),
            argmin_month(fall).alias("fall_month"),
            F.min(fall).alias("fall"),
        )
    )


def compute_report_figures(
    datasets: DataFrame, cases: DataFrame, reactions: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """Add all report metrics to each row of ``datasets``.

    These are the four case counts, the period, and label counts (``array<struct<label, n>>``
    sorted by label) for each of ``DIMENSIONS``. Cases and reactions are each scanned once.
    Labels are counted, and terms limited to the top ``k``, before being collected per dataset.
    Reactions with the ``PART`` salt column from ``groups.repartition_with_salt`` are aggregated
    and pruned within their existing partitions.
    """
    case_counts = _count_case_labels(cases)
    reaction_counts = _count_reaction_labels(reactions, k)
    aggregated = (
        repartition_evenly(
            case_counts.unionByName(reaction_counts, allowMissingColumns=True),
            "dataset_id",
        )
        .groupBy("dataset_id")
        .agg(
            sort_array(collect_list(struct("tally", "label", "n"))).alias("_counts"),
            F.min("first_date").alias("period_start"),
            F.max("last_date").alias("period_end"),
        )
    )
    joined = repartition_evenly(datasets, "dataset_id").join(
        aggregated, "dataset_id", "left"
    )
    return with_figure_columns(joined, _dimension_aggregates()).drop("_counts")


def with_figure_columns(
    datasets: DataFrame, dimension_counts: dict[str, Column]
) -> DataFrame:
    """Add a column for each of ``DIMENSIONS``, and the four case counts derived from them."""
    return datasets.withColumns(dimension_counts).withColumns(_case_count_columns())


def _count_case_labels(cases: DataFrame) -> DataFrame:
    """Count cases per dimension and ``label``. The ``tally`` column indexes ``DIMENSIONS``."""
    exploded_labels = posexplode(array(*map(case_labels().get, CASE_DIMENSIONS)))
    return (
        cases.select(
            "dataset_id", "received_date", exploded_labels.alias("tally", "label")
        )
        .filter("label is not null")
        .groupBy("dataset_id", "tally", "label")
        .agg(
            count("*").alias("n"),
            F.min("received_date").alias("first_date"),
            F.max("received_date").alias("last_date"),
        )
    )


def _count_reaction_labels(reactions: DataFrame, k: int) -> DataFrame:
    """Count all outcomes, the top ``k`` terms and the top ``k`` serious terms in one pass."""
    outcome_idx, term_idx, serious_term_idx = map(
        DIMENSIONS.index, ("outcome", "term", "serious_term")
    )
    is_term = col("is_term") == 1
    exploded_labels = posexplode(array("outcome", "term")).alias("is_term", "label")
    exploded_counts = posexplode(array("n_all", "n_serious")).alias("serious_only", "n")
    dimension_idx = (
        when(col("serious_only") == 1, serious_term_idx)
        .when(is_term, term_idx)
        .otherwise(outcome_idx)
    )
    group_cols = ["dataset_id", PART] if PART in reactions.columns else ["dataset_id"]
    counts = (
        reactions.select(*group_cols, "seriousness", exploded_labels)
        .groupBy(*group_cols, "is_term", "label")
        .agg(
            count("*").alias("n_all"),
            count_if(is_term & is_serious()).alias("n_serious"),
        )
        .select("*", exploded_counts)
        .select(*group_cols, dimension_idx.alias("tally"), "label", "n")
        .filter("n > 0")
    )
    is_ranked = col("tally") != outcome_idx
    if PART in group_cols:
        # A term can be in a dataset's top k without being in the top k of any salt bucket,
        # so only unsalted datasets are pruned here.
        partial_counts = _get_top_labels(
            counts, group_cols, is_ranked & isnull(PART), k
        )
        counts = partial_counts.groupBy("dataset_id", "tally", "label").agg(
            F.sum("n").alias("n")
        )
    return _get_top_labels(counts, ["dataset_id"], is_ranked, k)


def _get_top_labels(
    counts: DataFrame, group_cols: list[str], is_ranked: Column, k: int
) -> DataFrame:
    """Keep the top ``k`` labels per group and dimension where ``is_ranked``, and all other rows."""
    # Unranked rows have null sort keys, so they all tie at rank 1 and pass the filter.
    rank_window = Window.partitionBy(*group_cols, "tally").orderBy(
        when(is_ranked, -col("n")), when(is_ranked, col("label"))
    )
    ranked = counts.withColumn("place", rank().over(rank_window))
    return ranked.filter(col("place") <= k).drop("place")


@cache
def _dimension_aggregates() -> dict[str, Column]:
    def get_label_counts(dimension_idx: int) -> Column:
        counts = F.filter(
            coalesce("_counts", array()), lambda item: item["tally"] == dimension_idx
        )
        return transform(counts, lambda item: item.dropFields("tally"))

    return {name: get_label_counts(idx) for idx, name in enumerate(DIMENSIONS)}


@cache
def _case_count_columns() -> dict[str, Column]:
    def sum_counts(dimension: str, *labels: str) -> Column:
        counts = F.filter(dimension, lambda item: item["label"].isin(*labels))["n"]
        return aggregate(counts, lit(0).cast("bigint"), lambda acc, n: acc + n)

    return {
        "total_cases": sum_counts("seriousness", "serious", "not_serious", UNKNOWN),
        "serious_cases": sum_counts("seriousness", "serious"),
        "not_serious_cases": sum_counts("seriousness", "not_serious"),
        "expedited_cases": sum_counts("expedited", "yes"),
    }


def _monthly_window() -> WindowSpec:
    return Window.partitionBy("dataset_id").orderBy("year_month")
