"""Ranks, running totals and joins that stay parallel under data skew.

A plain window sends a whole group to one task. The running aggregates here split each group into
*blocks*, contiguous ranges of its sort order, and combine only one summary row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from caseloom.session import repartition_evenly, get_parallelism
from caseloom.sources.scratch import materialize

POSITION_BLOCK_BITS = 16
MIN_SALT_BUCKETS = 8
ROWS_PER_TILE = 256
MIN_SKEW_THRESHOLD = 128

PART = "_part"

Order = Sequence[Column | str]


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark applies this limit in every task before the shuffle, so group size doesn't matter.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def first_row_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, group_by, order_by, 1).drop("rank_no")


def position_block(position: Column | str) -> Column:
    """Bucket distinct integer positions into blocks of at most 65,536 rows."""
    return shiftright(position, POSITION_BLOCK_BITS)


def with_running_total(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    block: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value`` within each group.

    ``block`` must be non-null and non-decreasing when sorted by ``order_by``.
    """
    partials = _with_running_aggregate(rows, group_by, order_by, block, value, F.sum)
    return partials.select(*rows.columns, _cumulative_sum().alias(output_col))


def with_running_max(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    block: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the running maximum of ``value`` within each group, ignoring nulls."""
    partials = _with_running_aggregate(rows, group_by, order_by, block, value, F.max)
    return partials.select(
        *rows.columns, greatest("_in_block", "_before_block").alias(output_col)
    )


def with_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    block: Column,
    output_col: str,
    size: str = "group_size",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col`` and its row count as ``size``.

    ``rows`` is evaluated twice unless given a cheaper ``outline`` with the same groups and positions.
    """
    partials = _with_running_aggregate(
        rows, group_by, order_by, block, lit(1), F.sum, outline
    )
    return partials.select(
        *rows.columns, _cumulative_sum().alias(output_col), col("_in_group").alias(size)
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that no single process has to hold all of ``rows``.

    Spark estimates table size from compressed files and ignores salt replication, so it can mistake
    millions of repetitive rows for a table small enough to broadcast.
    """
    return rows.hint("merge")


def join_sections(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or left join on dataset and section, for tables with few rows per dataset.

    The dataset is the only equi-join key, so inputs already partitioned by it are not reshuffled.
    """
    renamed = right.withColumnsRenamed(
        {"dataset_id": "_dataset", "section_name": "_section"}
    )
    # Spark would treat an equality as a second join key and shuffle both sides on both keys.
    same_section = col("section_name").between(col("_section"), col("_section"))
    joined = left.join(
        renamed, (col("dataset_id") == col("_dataset")) & same_section, how
    )
    return joined.drop("_dataset", "_section")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Column | str = "row_order",
) -> DataFrame:
    """Join ``facts`` to a narrow lookup table with one row per key, salting every key.

    Salting splits a skewed key. It also keeps later steps from inheriting a partitioning by that
    key alone, which would stop adaptive execution from splitting it further. The whole lookup is
    replicated once per salt, so the salt count grows with the square root of the shuffle partition
    count. When row counts per key are known, ``skew_join_by_size`` is cheaper.
    """
    n_salts = max(MIN_SALT_BUCKETS, math.isqrt(get_parallelism(facts.sparkSession)))
    salted = facts.withColumn("_salt", pmod(F.hash(salt_by), lit(n_salts)))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(n_salts - 1))))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def salted_semi_join(
    facts: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    salt_by: Column | str = "row_order",
) -> DataFrame:
    """Return the ``facts`` whose key is in ``keys``, using a salted left semi join."""
    return salted_join(facts, keys.select(*on), on, "left_semi", salt_by)


def count_rows_per_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each key with its row count ``n``."""
    return rows.groupBy(*on).agg(count("*").alias("n"))


def find_skewed_keys(key_counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return keys with over half of one task's share of rows, with their salt count ``_salts``.

    ``key_counts`` has one row per key with its count ``n``, and is read again if any key is skewed.
    There are at most two skewed keys per task regardless of table size, so the result is broadcast.
    """
    total, max_count = (n or 0 for n in key_counts.agg(F.sum("n"), F.max("n")).first())
    threshold = max(
        total / (2 * get_parallelism(key_counts.sparkSession)), MIN_SKEW_THRESHOLD
    )
    n_salts = ceil(col("n") / threshold).alias("_salts")
    skewed_keys = key_counts.filter(col("n") > threshold).select(*on, n_salts)
    return broadcast(
        materialize(skewed_keys) if max_count > threshold else skewed_keys.limit(0)
    )


def with_salt(
    rows: DataFrame, crowded: DataFrame, on: Sequence[str], salt_by: Order
) -> DataFrame:
    """Add each row's ``_salt`` and its key's salt count ``_salts`` (1 unless in ``crowded``)."""
    with_salt_counts = rows.join(crowded, list(on), "left").fillna({"_salts": 1})
    return with_salt_counts.withColumn("_salt", pmod(xxhash64(*salt_by), col("_salts")))


def repartition_with_salt(
    rows: DataFrame, on: Sequence[str], key_counts: DataFrame, salt_by: Order
) -> DataFrame:
    """Repartition by key and sort within partitions, splitting skewed keys across partitions.

    ``key_counts`` is as in ``find_skewed_keys``. Column ``PART`` holds the salt for skewed keys and
    is null for all others. Grouping by key and ``PART`` then needs no further shuffle.
    """
    salted = with_salt(rows, find_skewed_keys(key_counts, on), on, salt_by)
    with_part = salted.withColumn(PART, when(col("_salts") > 1, col("_salt")))
    return repartition_evenly(
        with_part.drop("_salt", "_salts"), *on, PART
    ).sortWithinPartitions(*on)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Order,
    how: str = "inner",
    crowded: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform a many-to-one join, splitting the skewed keys in ``crowded`` across tasks.

    If ``crowded`` is omitted, it is computed by counting rows, so ``facts`` should be materialized.
    """
    if crowded is None:
        crowded = find_skewed_keys(count_rows_per_key(facts, on), on)
    salted = with_salt(facts, crowded, on, salt_by)
    replicated = _replicate_per_salt(lookup, crowded, on)
    if not may_broadcast:
        replicated = disable_broadcast(replicated)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt", "_salts")


def skew_join_by_size(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    key_counts: DataFrame,
    salt_by: Order,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one join, salting only the skewed keys.

    ``key_counts`` counts the facts as in ``find_skewed_keys``. Unlike ``salted_join``, this adds only
    a few rows per task to ``lookup``, which can therefore be as large as ``facts``. The lookup is
    materialized first so Spark can use its actual size to decide whether to shuffle ``facts``.
    """
    return prepare_skew_join(lookup, on, key_counts, salt_by)(facts, how)


def prepare_skew_join(
    lookup: DataFrame, on: Sequence[str], key_counts: DataFrame, salt_by: Order
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a reusable ``skew_join_by_size`` function that takes the facts and the join type."""
    skewed_keys = find_skewed_keys(key_counts, on)
    replicated = materialize(_replicate_per_salt(lookup, skewed_keys, on))

    def join(facts: DataFrame, how: str) -> DataFrame:
        salted = with_salt(facts, skewed_keys, on, salt_by)
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt", "_salts")

    return join


def compute_tile_counts(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that span multiple tiles, with their tile count ``_tiles``.

    The result is materialized so Spark can use its actual size to decide whether to broadcast it.
    """
    counts = rows.groupBy(*on).agg(ceil(count("*") / ROWS_PER_TILE).alias("_tiles"))
    return materialize(counts.filter("_tiles > 1"))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    tile_by: str,
    how: str = "inner",
    tiles: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join that splits each skewed key's cross product across tasks.

    The key's left rows are hashed into tiles by ``tile_by``, and its right rows are replicated to
    every tile. Joins with the same left side can reuse the tile counts in ``tiles``.
    """
    if tiles is None:
        tiles = compute_tile_counts(left, on)
    n_tiles = coalesce("_tiles", lit(1))

    def partition_by_tile(rows: DataFrame, tile: Column) -> DataFrame:
        tiled = rows.join(tiles, on, "left").withColumn("_tile", tile).drop("_tiles")
        return repartition_evenly(tiled, *on, "_tile")

    hashed_tile = pmod(xxhash64(tile_by), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    return (
        partition_by_tile(left, hashed_tile)
        .join(partition_by_tile(right, all_tiles), [*on, "_tile"], how)
        .drop("_tile")
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    tile_by: str,
    tiles: DataFrame,
    crowded: DataFrame,
) -> DataFrame:
    """Perform an inner ``tiled_join`` that also salts the right side's skewed keys (``crowded``).

    With tiling alone, a key with few left rows and very many right rows runs in a single task.
    """
    salted = with_salt(right, crowded, on, right.columns).drop("_salts")
    replicated, salted_tiles = (
        _replicate_per_salt(df, crowded, on) for df in (left, tiles)
    )
    return tiled_join(
        replicated, salted, [*on, "_salt"], tile_by, tiles=salted_tiles
    ).drop("_salt")


def _replicate_per_salt(
    lookup: DataFrame, crowded: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Replicate each row once for every ``_salt`` of its key."""
    all_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    return (
        lookup.join(crowded, list(on), "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )


def _cumulative_sum() -> Column:
    return col("_in_block") + coalesce("_before_block", lit(0))


def _with_running_aggregate(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    block: Column,
    value: Column,
    agg_func: Callable[[str], Column],
    outline: DataFrame | None = None,
) -> DataFrame:
    block_key = [*group_by, "_block"]
    block_rows, summary_input = (
        df.withColumns({"_block": block, "_value": value})
        for df in (rows, rows if outline is None else outline)
    )
    start = Window.unboundedPreceding
    preceding_blocks = (
        Window.partitionBy(*group_by).orderBy("_block").rowsBetween(start, -1)
    )
    block_summaries = (
        summary_input.groupBy(*block_key)
        .agg(agg_func("_value").alias("_value"))
        .select(
            *block_key,
            agg_func("_value").over(preceding_blocks).alias("_before_block"),
            agg_func("_value").over(Window.partitionBy(*group_by)).alias("_in_group"),
        )
    )
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(start, Window.currentRow)
    )
    return block_rows.withColumn(
        "_in_block", agg_func("_value").over(running_window)
    ).join(block_summaries, block_key)
