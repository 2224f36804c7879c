"""Exact hard negative mining over labelled embeddings, for contrastive training.

An anchor's *positives* are the top-scoring rows with the same label. A *hard negative* has a
different label and scores slightly below a positive. The margin excludes closer candidates, which
are more likely mislabelled than useful. Both are top-k searches within a score range, which
``segment_bounds`` runs for blocks of anchors against all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from caseloom.llm.block_search import QUERIES_PER_BLOCK, search_in_blocks
from caseloom.llm.segment_bounds import (
    SCORE_LIMIT,
    PairFilter,
    Vectors,
    ScoreRangeSearch,
    summarise_segments,
    summary_columns,
)
from caseloom.llm.texts import map_slices
from caseloom.operators.groups import top_k_per_group
from caseloom.sources.scratch import materialize


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    A negative must score between ``percents[0]`` and ``percents[1]`` percent of its positive's
    score. Each component ``x`` is quantised to ``floor(scale * x)``, so scores are exact integers.
    ``segment_lengths`` and ``anchors_per_block`` affect performance only.
    """

    n_positives: int = 5
    n_negatives: int = 3
    percents: tuple[int, int] = (50, 95)
    scale: int = 256
    segment_lengths: Sequence[int] = (16, 4, 2)
    anchors_per_block: int = QUERIES_PER_BLOCK


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the hard negatives for each anchor-positive pair, with a one-based ``rank``.

    ``embeddings`` must have ``vec_id``, ``label`` and ``embedding``; other columns are used only by
    ``is_anchor``. The result has ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Ranking is by descending score, then ascending id.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded.
    Shorter vectors, including empty ones, are treated as zero-padded. Pairs with an absolute score
    of 2**62 or more are excluded. Duplicate rows are separate candidates, but never positives for
    their own id, and duplicate anchors are deduplicated. Empty input returns no rows.
    """
    candidates = build_vector_summaries(embeddings, is_anchor, config)
    key = struct("vec_id", xxhash64("label", "vector").alias("content")).alias("anchor")
    anchors = materialize(
        candidates.filter("is_anchor").select("*", key).dropDuplicates(["anchor"])
    )

    def search_top_k(queries: DataFrame, pair_filter: PairFilter, k: int) -> DataFrame:
        hit_schema = StructType([queries.schema["anchor"]])
        hit_schema.add("window", queries.schema["windows"].dataType.elementType)
        hit_schema.add(candidates.schema["vec_id"]).add("score", "long")
        lengths = config.segment_lengths
        search_factory = partial(
            ScoreRangeSearch, k=k, eligible=pair_filter, segment_lengths=lengths
        )
        hits = search_in_blocks(
            candidates, queries, search_factory, hit_schema, config.anchors_per_block
        )
        return top_k_per_group(hits, ["anchor", "window"], [desc("score"), "vec_id"], k)

    full_range = array(_build_score_range(lit(-SCORE_LIMIT), lit(SCORE_LIMIT)))
    positives = search_top_k(
        anchors.withColumn("windows", full_range),
        _positive_pair_mask,
        config.n_positives,
    )
    min_score, max_score = (
        col("score").cast("decimal(20)") * pct / 100 for pct in config.percents
    )
    negative_range = _build_score_range(
        ceil(min_score), floor(max_score), "rank_no", "vec_id", "score"
    )
    score_ranges = positives.groupBy("anchor").agg(
        collect_list(negative_range).alias("windows")
    )
    return search_top_k(
        anchors.join(score_ranges, "anchor"), _negative_pair_mask, config.n_negatives
    ).select(
        col("anchor.vec_id").alias("anchor_id"),
        col("window.vec_id").alias("positive_id"),
        col("rank_no").alias("rank"),
        col("vec_id").alias("negative_id"),
        col("window.score").alias("positive_score"),
        col("score").alias("negative_score"),
    )


def build_vector_summaries(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Materialize the valid rows with their quantised ``vector`` and its segment summaries."""
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda value: F.abs(value) < float("inf"))
    valid_embeddings = embeddings.select(
        "vec_id", "label", "embedding", is_anchor.alias("is_anchor")
    ).filter(isnotnull("vec_id") & isnotnull("label") & is_finite)

    def summarise_batch(vectors: pa.ListArray) -> list[pa.ListArray]:
        return [vectors, *summarise_segments(vectors, config.segment_lengths)]

    quantised = transform(components, lambda value: floor(value * config.scale))
    summary_fields = [
        f"{name} array<double>" for name in summary_columns(config.segment_lengths)
    ]
    schema = ", ".join(["vector array<bigint>", *summary_fields])
    return materialize(
        map_slices(
            valid_embeddings,
            [quantised],
            summarise_batch,
            schema,
            ["vec_id", "label", "is_anchor"],
        )
    )


def _build_score_range(
    min_score: Column, max_score: Column, *extra_columns: str
) -> Column:
    def clamp(score: Column) -> Column:
        limit = lit(SCORE_LIMIT - 1)
        return greatest(-limit, least(score, limit)).cast("bigint")

    bounds = clamp(min_score).alias("lowest"), clamp(max_score).alias("highest")
    return struct(*bounds, *extra_columns)


def _positive_pair_mask(anchors: Vectors, rows: Vectors) -> np.ndarray:
    return (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)


def _negative_pair_mask(anchors: Vectors, rows: Vectors) -> np.ndarray:
    return anchors.labels[:, None] != rows.labels
