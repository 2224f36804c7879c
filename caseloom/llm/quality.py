"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labelling functions vote on every text. Spark counts each distinct vote pattern (at most
``3 ** n`` patterns for ``n`` functions), and expectation-maximisation estimates each function's
accuracy from these counts. The posterior probabilities serve as soft labels for a logistic
regression over hashed features. Only the logistic regression is used at inference time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from caseloom.llm.text_signals import TextProfiles
from caseloom.llm.texts import (
    ID_COLUMNS,
    PACKED_COLUMNS,
    get_passthrough_columns,
    apply_preserving_columns,
    map_slices,
    text_or_empty,
    to_utf8_bytes,
)
from caseloom.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    apply_labelling_functions,
    sigmoid,
)
from caseloom.sources.scratch import materialize

MAX_TRAINING_TEXTS = 8192
N_BUCKETS = 2048
L2_PENALTY = 0.01
TOLERANCE = 1e-6
THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A label model and the classifier fitted to it: one weight per hash bucket, then the bias."""

    label_model: LabelModel
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        profiles = TextProfiles(to_utf8_bytes(texts))
        log_odds = (
            profiles.features(len(self.weights) - 1) @ self.weights[:-1]
            + self.weights[-1]
        )
        return [np.where(profiles.n_words > 0, sigmoid(log_odds).round(6), 0.0)]


def train_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    training_texts: int = MAX_TRAINING_TEXTS,
    n_buckets: int = N_BUCKETS,
) -> QualityModel:
    """Fit the label model on all texts and the classifier on at most ``training_texts`` of them.

    Texts are deduplicated so that duplicates cannot dominate training, and texts without words are
    excluded. The classifier samples the texts with the smallest hashes, so the sample does not
    depend on partitioning. It is fitted on the driver, using a ``training_texts`` by ``n_buckets``
    feature matrix.
    """
    texts_df = docs.select(text_or_empty().alias("text")).filter(
        col("text").rlike(r"\S")
    )
    texts_df = texts_df.withColumn("text_hash", xxhash64("text"))

    def compute_votes(texts: pa.Array) -> list:
        return [
            list(
                apply_labelling_functions(
                    TextProfiles(to_utf8_bytes(texts)), labelling_functions
                )
            )
        ]

    votes_df = map_slices(
        texts_df, [col("text")], compute_votes, "votes array<tinyint>", ["text_hash"]
    )
    votes_df = materialize(votes_df.distinct())
    vote_counts = votes_df.groupBy("votes").count().toArrow()
    votes = np.reshape(vote_counts["votes"].to_pylist(), (-1, len(labelling_functions)))
    counts = vote_counts["count"].to_numpy()
    label_model = LabelModel.fit(
        votes, counts, [lf.fault for lf in labelling_functions]
    )

    def build_examples(texts: pa.Array) -> list:
        profiles = TextProfiles(to_utf8_bytes(texts))
        features = profiles.features(n_buckets)
        labels = label_model.posterior(
            apply_labelling_functions(profiles, labelling_functions)
        )
        buckets = [np.flatnonzero(row).astype(np.int32) for row in features]
        return [
            labels,
            buckets,
            [row[indices] for row, indices in zip(features, buckets)],
        ]

    sample_hashes_df = (
        votes_df.select("text_hash").orderBy("text_hash").limit(training_texts)
    )
    max_hash = sample_hashes_df.agg(F.max("text_hash")).first()[0]
    sample_df = texts_df.filter(col("text_hash") <= lit(max_hash)).dropDuplicates(
        ["text_hash"]
    )
    output_schema = "label float, buckets array<int>, amounts array<float>"
    examples = map_slices(
        sample_df, [col("text")], build_examples, output_schema, ["text_hash"]
    ).toArrow()
    return QualityModel(
        label_model, fit_logistic(*_build_training_set(examples, n_buckets))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    threshold: float = THRESHOLD,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return each row's ``score`` (the probability that it is high quality) and a ``keep`` flag.

    If ``model`` is omitted, one is trained on ``docs`` first. The threshold is inclusive. Null,
    empty and blank texts score 0, and identical texts get identical scores.

    Texts are never truncated, and ids may be null or duplicated. Empty input returns no rows. Other
    columns are ignored unless listed in ``carry``.
    """
    scorer = model or train_quality_model(docs)
    scored_df = map_slices(
        docs,
        [text_or_empty()],
        scorer,
        "score double",
        get_passthrough_columns(carry, ["keep"]),
    )
    return scored_df.withColumn("keep", col("score") >= threshold)


def drop_low_quality(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Return only the rows that ``score_quality`` flags as ``keep``."""
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model, carry=PACKED_COLUMNS).filter("keep")
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = L2_PENALTY
) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels with Newton steps until convergence."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = (features @ weights).astype(np.float64)
        cross_entropy = np.logaddexp(0, log_odds) - labels * log_odds
        return cross_entropy.sum() + penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1], np.float32)
    while True:
        probabilities = sigmoid(features @ weights)
        gradient = (probabilities - labels) @ features + penalty * weights
        step = _solve_newton_step(
            features, probabilities * (1 - probabilities), penalty, gradient
        )
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - new_loss <= TOLERANCE * prev_loss:
            return weights.astype(np.float64)


def _solve_newton_step(
    features: np.ndarray, curvature: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Solve ``H @ step = gradient`` by conjugate gradients without forming the Hessian ``H``."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (residual_sq := residual @ residual) > 0.01 * (gradient @ gradient):
        hessian_product = (
            curvature * (features @ direction)
        ) @ features + penalty * direction
        step_size = residual_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_sq * direction
    return step


def _build_training_set(
    examples: pa.Table, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return dense features with a trailing bias column and their labels, sorted by text hash."""
    order = np.argsort(examples["text_hash"].to_numpy())
    features = np.zeros((len(order), n_buckets + 1), np.float32)
    features[:, -1] = 1
    for row, i in zip(features, order):
        row[examples["buckets"][i].values.to_numpy()] = examples["amounts"][
            i
        ].values.to_numpy()
    return features, examples["label"].to_numpy()[order]
