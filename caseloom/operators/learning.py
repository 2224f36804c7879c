"""Models for prioritizing manual review. Their scores are never included in a report.

Tokens are feature-hashed, so no vocabulary is built and unseen values need no special handling.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    size,
    to_date,
    transform,
)

from caseloom.functions import display
from caseloom.functions.cells import split_comma_separated
from caseloom.functions.common import case_when, fill_unknown
from caseloom.functions.text import matches
from caseloom.operators.cases import (
    get_first_row_per_case,
    filter_rows_with_case_id,
    collect_term_sets,
)
from caseloom.schema import CASE_KEY, TERMS
from caseloom.sources.scratch import materialize

NUM_HASH_FEATURES = 1 << 16

# Effectively unlimited, so every fit runs until it meets its convergence tolerance.
_NO_LIMIT = 2**31 - 1


def predict_seriousness(listing: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train a seriousness classifier on cases received before ``cutoff`` and score later cases.

    Uses only features available before assessment: terms, patient, country, reporter and drugs.
    """
    terms = split_comma_separated(lower(TERMS))
    drugs = split_comma_separated(lower("drugs"))
    tokens = concat(
        _prefix_tokens("term", terms),
        _prefix_tokens("drug", drugs),
        _categorical_tokens(
            age=col("age_bucket"),
            sex=lower("sex"),
            country=lower("country"),
            reporter=col("qualification"),
            terms=_log_bucket(size(terms)),
            drugs=_log_bucket(size(drugs)),
        ),
    )
    label = case_when(col("seriousness"), {"serious": True, "not_serious": False})
    is_new = col("received_date") >= cutoff
    return _fit_and_score(
        get_first_row_per_case(listing),
        [*CASE_KEY, "seriousness"],
        tokens,
        label,
        is_new,
    )


def predict_review_risk(reviewed_drafts: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on drafts from before ``cutoff`` and score later drafts' risk of a flag or edit."""
    words = matches(lower("draft_text"), r"\p{L}+|[<>]")
    tokens = concat(
        words,
        _categorical_tokens(
            section=col("section_name"),
            model=col("model_name"),
            length=_log_bucket(length("draft_text")),
        ),
    )
    sent_back = case_when(
        col("decision"), {"approve": False, "flag": True, "edit": True}
    )
    drafts = reviewed_drafts.withColumn("sent_back", sent_back)
    is_new = to_date("generated_at") >= cutoff
    return _fit_and_score(
        drafts, ["draft_id", "sent_back"], tokens, col("sent_back"), is_new
    )


def cluster_reaction_profiles(
    listing: DataFrame, n_profiles: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster cases that have terms into profiles using k-means on L2-normalized term vectors."""
    cases = materialize(
        collect_term_sets(
            filter_rows_with_case_id(listing), CASE_KEY, lower=True
        ).filter(size("terms") > 0)
    )
    vectors = Normalizer(inputCol="features", outputCol="unit").transform(
        _hash_features(cases, "terms")
    )
    if cases.isEmpty():
        clustered = cases.withColumn("prediction", lit(0))
    else:
        kmeans = KMeans(
            featuresCol="unit", k=n_profiles, seed=seed, maxIter=_NO_LIMIT, tol=1e-2
        )
        clustered = kmeans.fit(vectors).transform(vectors)
    return clustered.select(
        *CASE_KEY, size("terms").alias("n_terms"), col("prediction").alias("profile_no")
    )


def _fit_and_score(
    df: DataFrame, output_cols: list[str], tokens: Column, label: Column, is_new: Column
) -> DataFrame:
    """Fit a logistic regression on labelled historical rows and return a ``score`` per new row."""
    columns = {"tokens": tokens, "label": label.cast("double"), "is_new": is_new}
    examples = materialize(df.withColumns(columns).select(*output_cols, *columns))
    training_df = examples.filter(~col("is_new") & isnotnull("label"))
    scoring_df = examples.filter("is_new")
    n_examples, positive_rate = training_df.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        return scoring_df.select(
            *output_cols,
            lit(0.5 if positive_rate is None else positive_rate).alias("score"),
        )

    # Regularization acts as a fixed prior on the weights, so it weakens as the training set grows.
    regression = LogisticRegression(
        regParam=10 / n_examples, standardization=False, maxIter=_NO_LIMIT, tol=1e-4
    )
    predictions = regression.fit(_hash_features(training_df, "tokens")).transform(
        _hash_features(scoring_df, "tokens")
    )
    return predictions.select(
        *output_cols, vector_to_array("probability")[1].alias("score")
    )


def _hash_features(df: DataFrame, input_col: str) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol=input_col,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df)


def _prefix_tokens(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: display.text(f"{prefix}=", value))


def _categorical_tokens(**features: Column) -> Column:
    return array(
        *(
            display.text(f"{name}=", fill_unknown(value))
            for name, value in features.items()
        )
    )


def _log_bucket(n: Column) -> Column:
    return floor(2 * log2(n + 1)).cast("string")
