"""Validate that a text's numbers and claims are supported by its section's evidence.

Once a text is joined to its packet, both checks are row-level expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    inline_outer,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from caseloom.config import ClaimRule
from caseloom.functions import claims
from caseloom.functions.common import fill_null, fill_unknown
from caseloom.functions.text import is_denial, split_sentences, extract_numbers, strip
from caseloom.operators.groups import skew_join
from caseloom.schema import SECTION_KEY
from caseloom.session import repartition_evenly

VERDICT_COLUMNS = ("passed", "bad_numbers", "n_claims", "broken_rules")


def extract_narrative_numbers(drafts: DataFrame) -> DataFrame:
    """Return one row for each distinct number in each draft."""
    return drafts.select(
        "draft_id", explode(extract_numbers("draft_text")).alias("number_text")
    )


def flag_denial_sentences(drafts: DataFrame) -> DataFrame:
    """Split drafts into sentences and flag those that only deny something was supplied or done."""
    trimmed = transform(split_sentences("draft_text"), lambda sentence: strip(sentence))
    sentences = posexplode(array_remove(trimmed, "")).alias("position", "sentence")
    return drafts.select("draft_id", sentences).select(
        "draft_id",
        (col("position") + 1).alias("sentence_no"),
        "sentence",
        is_denial(col("sentence")).alias("is_denial"),
    )


def allowed_numbers() -> Column:
    """Return the numbers in a packet's display values, including those in labels and dates."""
    return extract_numbers(concat_ws(" ", "evidence.display_value"))


def extract_packet_numbers(packets: DataFrame) -> DataFrame:
    """Return one row for each allowed number in each packet."""
    return packets.select(*SECTION_KEY, explode(allowed_numbers()).alias("number_text"))


def select_grounding_context(packets: DataFrame) -> DataFrame:
    """Select only the packet columns that the grounding checks need."""
    return packets.select(
        *SECTION_KEY,
        "product_name",
        "limitations",
        allowed_numbers().alias("allowed_numbers"),
    )


def with_verdict(texts: DataFrame, rules: Sequence[ClaimRule]) -> DataFrame:
    """Add ``n_numbers`` and the verdict to rows with a ``draft_text`` and its grounding context."""
    temp_cols = {"_numbers": extract_numbers("draft_text"), "_claims": _claims(*rules)}
    unsupported_numbers = sort_array(array_except("_numbers", "allowed_numbers"))
    violated_rules = sort_array(array_distinct("_claims.rule_name"))
    verdict_cols = {
        "n_numbers": size("_numbers").cast("bigint"),
        "bad_numbers": array_join(unsupported_numbers, ", "),
        "n_claims": size("_claims").cast("bigint"),
        "broken_rules": array_join(violated_rules, ", "),
    }
    return (
        texts.withColumns(temp_cols)
        .withColumns(verdict_cols)
        .withColumn("passed", (col("bad_numbers") == "") & (col("n_claims") == 0))
        .drop(*temp_cols)
    )


def check_texts(
    texts: DataFrame, context: DataFrame, rules: Sequence[ClaimRule]
) -> DataFrame:
    """Validate one text per section, dropping sections that have no grounding context."""
    checked = with_verdict(repartition_evenly(texts.join(context, SECTION_KEY)), rules)
    return checked.select(*texts.columns, "n_numbers", *VERDICT_COLUMNS)


def judge_drafts(
    drafts: DataFrame,
    context: DataFrame,
    rules: Sequence[ClaimRule],
    may_broadcast: bool = True,
) -> DataFrame:
    """Validate stored drafts like ``check_texts``, allowing any number of drafts per section."""
    checked = with_verdict(_join_section_columns(drafts, context, may_broadcast), rules)
    return checked.select(*drafts.columns, "n_numbers", *VERDICT_COLUMNS)


def unsupported_claims(
    drafts: DataFrame, sections: DataFrame, rules: Sequence[ClaimRule]
) -> DataFrame:
    """Return one row per draft and violated pattern, with the offending phrase.

    ``sections`` provides the product and limitations for each dataset and section.
    """
    return (
        _join_section_columns(drafts, sections)
        .select("draft_id", inline(_claims(*rules)))
        .select(
            "draft_id", "pattern_id", "rule_name", "pattern_index", "phrase", "reason"
        )
    )


def trace_numbers_to_evidence(drafts: DataFrame, packets: DataFrame) -> DataFrame:
    """Map each number in a draft to every evidence value containing it, or to 'untraced' if none."""
    matching_evidence = F.filter(
        "evidence", lambda item: array_contains(item["numbers"], col("number_text"))
    )
    return (
        _join_draft_and_evidence_numbers(drafts, packets)
        .withColumn("number_text", explode("draft_numbers"))
        .withColumn("source", explode_outer(matching_evidence))
        .select(
            "draft_id",
            "number_text",
            fill_null("source.evidence_id", "untraced").alias("evidence_id"),
            *SECTION_KEY,
            "source.provenance",
        )
    )


def compute_evidence_coverage(drafts: DataFrame, packets: DataFrame) -> DataFrame:
    """Measure how much of each evidence value a draft quotes, since omissions pass the checks."""
    n_numbers = col("n_numbers")
    n_quoted = col("n_quoted")
    coverage = (
        when(n_numbers == 0, "no_numbers")
        .when(n_quoted == n_numbers, "full")
        .when(n_quoted == 0, "none")
        .otherwise("partial")
    )
    return (
        _join_draft_and_evidence_numbers(drafts, packets)
        .select("draft_id", "draft_numbers", inline_outer("evidence"))
        .filter(col("evidence_id").isNotNull())
        .select(
            "draft_id",
            "evidence_id",
            size("numbers").cast("bigint").alias("n_numbers"),
            size(array_intersect("numbers", "draft_numbers"))
            .cast("bigint")
            .alias("n_quoted"),
        )
        .withColumn("coverage", coverage)
    )


def build_model_scorecard(checked_drafts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Aggregate check results and review decisions by model and section."""
    decision = col("decision")
    return (
        checked_drafts.withColumn("is_blank", fill_null("draft_text", "") == "")
        .join(decisions.select("draft_id", "decision"), "draft_id", "left")
        .groupBy(fill_unknown("model_name").alias("model_name"), "section_name")
        .agg(
            count("*").alias("n_drafts"),
            count_if("is_blank").alias("n_blank"),
            count_if("passed").alias("n_passed"),
            count_if(col("bad_numbers") != "").alias("n_bad_numbers"),
            count_if(col("n_claims") > 0).alias("n_with_claims"),
            (count_if("passed") / count("*")).alias("pass_rate"),
            count_if(decision == "approve").alias("n_approved"),
            count_if(decision.isin("flag", "edit")).alias("n_sent_back"),
        )
    )


@cache
def _claims(*rules: ClaimRule) -> Column:
    return claims.find_unsupported_claims(
        col("draft_text"), col("product_name"), col("limitations"), rules
    )


def _join_section_columns(
    drafts: DataFrame, sections: DataFrame, may_broadcast: bool = True
) -> DataFrame:
    """Join section columns to drafts and repartition, as matching costs far more than a shuffle."""
    joined = skew_join(
        drafts, sections, SECTION_KEY, ["draft_id"], may_broadcast=may_broadcast
    )
    return repartition_evenly(joined)


def _join_draft_and_evidence_numbers(
    drafts: DataFrame, packets: DataFrame
) -> DataFrame:
    evidence = transform(
        "evidence",
        lambda item: struct(
            item["evidence_id"].alias("evidence_id"),
            item["provenance"].alias("provenance"),
            extract_numbers(item["display_value"]).alias("numbers"),
        ),
    )
    return drafts.select(
        "draft_id", *SECTION_KEY, extract_numbers("draft_text").alias("draft_numbers")
    ).join(packets.select(*SECTION_KEY, evidence.alias("evidence")), SECTION_KEY)
