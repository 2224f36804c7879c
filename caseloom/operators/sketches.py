"""Approximate aggregations using bounded-size sketches, for low-latency dashboards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode_outer,
    year,
)

from caseloom.functions.cells import parse_date, split_comma_separated
from caseloom.functions.common import explode_key_values
from caseloom.operators.cases import get_first_row_per_case, explode_terms
from caseloom.schema import CASE_ID, TERMS
from caseloom.session import get_parallelism

# 2**13 registers: at most 8 KiB per sketch and a standard error of about 1.2 percent.
HLL_PRECISION = 13

# With this many counters, the error in a count is less than 0.035 percent of the total.
MAX_TRACKED_TERMS = 10_000

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def dataset_sketches(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the row count and case id and term HLL sketches per non-empty registered dataset."""

    def build_hll_sketch(column: str) -> Column:
        # HyperLogLog sketches skip empty strings, which are valid ids here, so add a prefix.
        return hll_sketch_agg(concat(lit(":"), column), HLL_PRECISION)

    is_first_exploded_row = coalesce("term_index", lit(0)) == 0
    return (
        listing.select(
            "*",
            posexplode_outer(split_comma_separated(TERMS)).alias("term_index", "term"),
        )
        .groupBy("dataset_id")
        .agg(
            count_if(is_first_exploded_row).alias("n_rows"),
            build_hll_sketch(CASE_ID).alias("case_sketch"),
            build_hll_sketch("term").alias("term_sketch"),
        )
        .join(datasets.select("dataset_id", "product_name"), "dataset_id")
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cases and terms per product and for the portfolio by merging sketches."""
    grains = {"product": col("product_name"), "portfolio": lit("all")}
    return (
        sketches.select(
            "n_rows",
            "case_sketch",
            "term_sketch",
            explode_key_values(grains, "grain", "product_name"),
        )
        .groupBy("grain", "product_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("case_sketch")).alias("approx_cases"),
            hll_sketch_estimate(hll_union_agg("term_sketch")).alias("approx_terms"),
        )
    )


def estimate_frequent_terms(listing: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the terms with an estimated share of at least ``min_share``, per received year.

    Terms are hash-sharded across several sketches per year, so no single task merges a whole year.
    """
    top_terms = call_function(
        "approx_top_k",
        col("term"),
        lit(math.ceil(2 / min_share)),
        lit(MAX_TRACKED_TERMS),
    )
    shard = pmod(F.hash("term"), lit(get_parallelism(listing.sparkSession)))
    return (
        explode_terms(
            listing.withColumn("received_year", year(parse_date(col("receivedate"))))
        )
        .groupBy("received_year", shard)
        .agg(count("received_year").alias("n_dated"), top_terms.alias("leaders"))
        .filter("n_dated > 0")
        .withColumn(
            "n_total", F.sum("n_dated").over(Window.partitionBy("received_year"))
        )
        .select(
            "received_year", inline("leaders").alias("term", "approx_count"), "n_total"
        )
        .filter(col("approx_count") >= min_share * col("n_total"))
    )


def estimate_age_quartiles(listing: DataFrame) -> DataFrame:
    """Estimate patient age quartiles per dataset and seriousness."""
    percentiles = {"age_p25": 0.25, "age_p50": 0.5, "age_p75": 0.75}
    quartiles = percentile_approx(
        "age_years", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        get_first_row_per_case(listing)
        .groupBy("dataset_id", "seriousness")
        .agg(
            count("age_years").alias("n_cases"),
            *(quartiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
        .filter("n_cases > 0")
    )
