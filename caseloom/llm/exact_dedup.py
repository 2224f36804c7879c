"""Sort-based exact deduplication using only built-in Spark functions.

Spark samples partition boundaries, range-partitions the normalised texts and sorts each partition,
spilling to disk if needed. Duplicates are then adjacent, and a row starts a new group unless its
text is byte-identical to the previous row's. Hash collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    lag,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from caseloom.llm.texts import (
    ID_COLUMNS,
    PACKED_COLUMNS,
    get_passthrough_columns,
    apply_preserving_columns,
    text_or_empty,
)
from caseloom.operators.groups import find_skewed_keys, with_salt
from caseloom.session import get_parallelism
from caseloom.sources.scratch import materialize

# Sampled range keys are collected on the driver, so a key holds only a text prefix of this many
# bytes, followed by the digest to distribute texts that share a prefix.
SPLITTER_BYTES = 32

_GROUP_KEY = ("lead", "text_sha256", "_salt")
_RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space."""
    return regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def mark_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Annotate each row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared and hashed after whitespace normalisation, with null treated as empty.
    Exactly one row per group is marked ``kept``: one with the smallest id, even if that id is
    duplicated. ``keep_id`` is null only if all ids in the group are null. Duplicate rows all count
    towards ``group_size``.

    Groups too large for one task are salted and sorted per bucket. A second sort over the first
    row of each bucket merges the results.

    Texts are compared in full, regardless of length. Empty input returns no rows. Other columns
    are ignored unless listed in ``carry``.
    """
    normalised = docs.select(
        "doc_id",
        struct(
            "doc_id", *get_passthrough_columns(carry, ("doc_id", *_RESULT_COLUMNS))
        ).alias("row"),
        normalise_whitespace(text_or_empty()).cast("binary").alias("content"),
    ).withColumns(
        {
            "lead": substring("content", 1, SPLITTER_BYTES),
            "text_sha256": _digest("content"),
        }
    )
    size_kb = F.sum(1 + length("content") / 1024).alias("n")
    key_sizes = materialize(
        normalised.groupBy(xxhash64("content").alias("crowd")).agg(size_kb)
    )
    salted = with_salt(
        normalised.withColumns({"crowd": xxhash64("content"), "group_size": lit(1)}),
        find_skewed_keys(key_sizes, ["crowd"]),
        ["crowd"],
        ["doc_id"],
    )
    partial_groups = materialize(_group_adjacent_duplicates(salted.drop("crowd")))

    bucket_key = struct("text_sha256", "_salt", "run").alias("slice")
    skewed = partial_groups.filter("_salts > 1").select("*", bucket_key)
    representatives = skewed.filter("kept").drop("row").withColumn("_salt", lit(0))
    merged_groups = _group_adjacent_duplicates(representatives).withColumnRenamed(
        "kept", "leads"
    )
    resolved = (
        skewed.drop("keep_id", "group_size")
        .join(merged_groups.select("slice", "keep_id", "group_size", "leads"), "slice")
        .withColumn("kept", col("kept") & col("leads"))
        .select(*partial_groups.columns)
    )
    columns = [
        f"row.{name}" for name in get_passthrough_columns(carry, _RESULT_COLUMNS)
    ]
    return (
        partial_groups.filter("_salts = 1")
        .union(resolved)
        .select(*columns, *_RESULT_COLUMNS)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row that ``mark_exact_duplicates`` selects per group."""
    return apply_preserving_columns(
        docs, lambda df: mark_exact_duplicates(df, PACKED_COLUMNS).filter("kept")
    )


def _digest(content: str) -> Column:
    return sha2(content, 256)


def _group_adjacent_duplicates(df: DataFrame) -> DataFrame:
    """Sort by content and annotate each run of duplicates with its minimum id and total size.

    Content is retained only on the first row of each salted bucket, for the merge pass.
    """
    sort_window = Window.partitionBy(*_GROUP_KEY).orderBy(
        "content", asc_nulls_last("doc_id")
    )
    cumulative_window = sort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy(*_GROUP_KEY, "run")
    return (
        df.repartitionByRange(get_parallelism(df.sparkSession), *_GROUP_KEY)
        .withColumn(
            "kept", ~col("content").eqNullSafe(lag("content").over(sort_window))
        )
        .withColumn("run", count_if("kept").over(cumulative_window))
        .withColumn("content", when(col("kept") & (col("_salts") > 1), col("content")))
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "group_size": F.sum("group_size").over(run_window),
            }
        )
    )
