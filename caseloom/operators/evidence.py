"""Build the display strings that a narrative may quote, and scope them to report sections.

A *dossier* is a dataset's metadata row together with its figures and its ``evidence``. A *packet*
is a dossier for one section, whose ``evidence`` holds only what that section may quote.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    max_by,
    min_by,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from caseloom.config import Section
from caseloom.functions import display
from caseloom.functions.common import typed_literal, fill_null, fill_unknown, strings
from caseloom.operators.cases import case_table, build_reaction_table
from caseloom.operators.groups import skew_join_by_size, count_rows_per_key
from caseloom.operators.metrics import compute_report_figures
from caseloom.schema import SECTION_KEY
from caseloom.sources.scratch import materialize

ANALYSIS_VERSION = "1.0.0"

_SECTIONS_TYPE = (
    "array<struct<section_name:string,section_order:int,title:string,"
    "required_evidence:array<string>,narration_rules:array<string>,fixed_text:string>>"
)


def _format_date(figure: Column) -> Column:
    return fill_unknown(figure.cast("string"))


def _format_case_percentage(figure: Column) -> Column:
    return display.text(display.format_percentage(figure, col("total_cases")), "%")


def _format_group_counts(tally: Column) -> Column:
    return display.format_comma_list(
        tally, lambda item: display.text(item["label"], ": ", display.count(item["n"]))
    )


def _format_ranking(tally: Column) -> Column:
    return display.format_comma_list(
        display.sort_by_count(tally),
        lambda item: display.text(item["label"], " (", display.count(item["n"]), ")"),
    )


def _format_trend(tally: Column) -> Column:
    months = display.format_comma_list(
        display.with_deltas(tally),
        lambda item: display.text(
            item["label"],
            ": ",
            display.count(item["n"]),
            " (",
            display.format_signed(item["delta"]),
            ")",
        ),
    )
    return when(size(tally) > 0, months).otherwise("no dated cases")


class Evidence(NamedTuple):
    """Definition of a quotable value: its kind, source column and formatter."""

    kind: str
    figure: str
    show: Callable[[Column], Column]


# Evidence definitions for a report, keyed by id.
EVIDENCE = {
    "case.total_cases": Evidence("count", "total_cases", display.count),
    "case.serious_cases": Evidence("count", "serious_cases", display.count),
    "case.not_serious_cases": Evidence("count", "not_serious_cases", display.count),
    "case.expedited_cases": Evidence("count", "expedited_cases", display.count),
    "case.serious_pct": Evidence("percent", "serious_cases", _format_case_percentage),
    "case.period_start": Evidence("date_range", "period_start", _format_date),
    "case.period_end": Evidence("date_range", "period_end", _format_date),
    "case.age_groups": Evidence("list", "age_group", _format_group_counts),
    "case.sex": Evidence("list", "sex", _format_group_counts),
    "case.country": Evidence("list", "country", _format_group_counts),
    "case.reporter_qualification": Evidence(
        "list", "reporter_qualification", _format_group_counts
    ),
    "react.outcome_counts": Evidence("list", "outcome", _format_group_counts),
    "react.top_reactions": Evidence("list", "term", _format_ranking),
    "react.top_serious_reactions": Evidence("list", "serious_term", _format_ranking),
    "trend.monthly_cases": Evidence("list", "month", _format_trend),
}

# Origins used in provenance strings for evidence that is not a case metric.
ORIGINS = {
    "react.outcome_counts": "reaction_metrics.compute_reaction_metrics.outcomes",
    "react.top_reactions": "reaction_metrics.compute_reaction_metrics.top_reactions",
    "react.top_serious_reactions": (
        "reaction_metrics.compute_reaction_metrics.top_serious_reactions"
    ),
    "trend.monthly_cases": "time_trends.compute_time_trends.monthly_cases",
}


@cache
def display_value(evidence_id: str) -> Column:
    """Return the exact display string for an evidence id from ``compute_report_figures`` columns."""
    evidence = EVIDENCE[evidence_id]
    return evidence.show(col(evidence.figure))


def quoted(evidence_id: str) -> Column:
    """Return an evidence id's display value from a dossier or packet, or null if it is absent."""
    matches = F.filter("evidence", lambda item: item["evidence_id"] == evidence_id)
    return get(matches, 0)["display_value"]


def with_evidence(figures: DataFrame) -> DataFrame:
    """Add ``evidence``: every value with its origin, analysis version and source hash."""
    source_hash = substring("source_sha256", 1, 8)
    origins = [
        f"{ORIGINS.get(name, f'case_metrics.{name}')}() v{ANALYSIS_VERSION} dataset:"
        for name in EVIDENCE
    ]
    evidence = arrays_zip(
        strings(EVIDENCE).alias("evidence_id"),
        strings(item.kind for item in EVIDENCE.values()).alias("kind"),
        array(*map(display_value, EVIDENCE)).alias("display_value"),
        transform(strings(origins), lambda origin: concat(origin, source_hash)).alias(
            "provenance"
        ),
    )
    return figures.withColumn("evidence", evidence)


def compute_listing_figures(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Compute report figures directly from raw listing rows."""
    return compute_report_figures(
        datasets, case_table(listing), build_reaction_table(listing)
    )


def build_dossiers(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Build one dossier per row of ``datasets``, including datasets with no listing rows."""
    return with_evidence(compute_listing_figures(listing, datasets))


def evidence_table(dossiers: DataFrame) -> DataFrame:
    """Return one row per dataset and evidence id, with kind, display value and provenance."""
    return dossiers.select("dataset_id", inline_outer("evidence"))


def explode_sections(datasets: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Repeat each row once per report section, adding the section's settings as columns."""
    settings = typed_literal([asdict(section) for section in sections], _SECTIONS_TYPE)
    return datasets.select("*", inline(settings))


def build_packets(dossiers: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Build one packet per dossier and section, with evidence in the section's declared order."""
    unknown_ids = {
        name for section in sections for name in section.required_evidence
    } - set(EVIDENCE)
    if unknown_ids:
        raise ValueError(f"no such evidence: {', '.join(sorted(unknown_ids))}")
    ids = strings(EVIDENCE)
    section_evidence = transform(
        "required_evidence",
        lambda name: element_at("evidence", array_position(ids, name).cast("int")),
    )
    return explode_sections(dossiers, sections).withColumn("evidence", section_evidence)


def describe_packets(packets: DataFrame) -> DataFrame:
    """Format packets as plain text so that the model's input can be inspected."""
    pairs = transform(
        "evidence",
        lambda item: display.text(item["evidence_id"], "=", item["display_value"]),
    )
    return packets.select(
        *SECTION_KEY,
        size("evidence").alias("n_evidence"),
        display.lines(pairs).alias("evidence"),
        display.lines(col("limitations")).alias("limitations"),
        display.lines(col("narration_rules")).alias("narration_rules"),
        concat_ws(", ", "cited_case_ids").alias("case_ids"),
    )


def find_missing_evidence(
    requests: DataFrame,
    analysed: DataFrame,
    sections: Sequence[Section],
    extra_required: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return the requested sections for which no packet can be built, with the reason.

    The ``analysed`` datasets have all of ``EVIDENCE`` and all others have none, so missing evidence
    can be identified without computing any figures.
    """
    extra = extra_required or {}
    ids_by_section = {
        section.section_name: [
            *section.required_evidence,
            *extra.get(section.section_name, ()),
        ]
        for section in sections
    }
    required_ids = try_element_at(
        typed_literal(ids_by_section, "map<string,array<string>>"), "section_name"
    )
    computed = analysed.select("dataset_id", strings(EVIDENCE).alias("computed"))
    missing_ids = array_except(required_ids, coalesce("computed", array()))
    return (
        requests.select(*SECTION_KEY)
        .distinct()
        .join(computed, "dataset_id", "left")
        .select(
            *SECTION_KEY,
            explode(fill_null(missing_ids, [""])).alias("evidence_id"),
            when(required_ids.isNull(), "unknown_section")
            .otherwise("not_computed")
            .alias("problem"),
        )
    )


def filter_to_data_lock(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the listing rows for ``datasets``, excluding those issued after the data lock."""
    join_key = ["dataset_id"]
    locks = datasets.select("dataset_id", "locked_at")
    joined = skew_join_by_size(
        listing, locks, join_key, count_rows_per_key(listing, join_key), ["row_order"]
    )
    return joined.filter(fill_null(col("report_date") <= col("locked_at"), True)).drop(
        "locked_at"
    )


def detect_evidence_drift(
    listing: DataFrame, datasets: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    """Return evidence changed by rows issued after the data lock, and the sections that quote it.

    Only datasets with late rows are analysed. The current snapshot and the snapshot at the lock are
    treated as separate datasets and aggregated in a single pass.
    """
    dataset_stats = listing.groupBy("dataset_id").agg(
        F.max("report_date").alias("newest"), count("*").alias("n")
    )
    affected = materialize(
        datasets.join(dataset_stats, "dataset_id")
        .filter(col("newest") > col("locked_at"))
        .select("dataset_id", "locked_at", "n")
    )
    rows = skew_join_by_size(
        listing, affected.drop("n"), ["dataset_id"], affected, ["row_order"]
    )

    def explode_snapshots(df: DataFrame, is_late: Column) -> DataFrame:
        at_lock_flags = when(is_late, lit([False])).otherwise(lit([False, True]))
        exploded = df.withColumn("at_lock", explode(at_lock_flags))
        return exploded.withColumn("dataset_id", struct("dataset_id", "at_lock"))

    is_late = col("report_date") > col("locked_at")
    figures = compute_listing_figures(
        explode_snapshots(rows, is_late), explode_snapshots(affected, lit(False))
    )
    quoting_sections = [
        ", ".join(
            section.section_name
            for section in sections
            if name in section.required_evidence
        )
        for name in EVIDENCE
    ]
    comparisons = arrays_zip(
        strings(EVIDENCE).alias("evidence_id"),
        "value_at_lock",
        "value_now",
        strings(quoting_sections).alias("sections"),
    )
    return (
        figures.select(
            "dataset_id.*", array(*map(display_value, EVIDENCE)).alias("shown")
        )
        .groupBy("dataset_id")
        .agg(
            max_by("shown", "at_lock").alias("value_at_lock"),
            min_by("shown", "at_lock").alias("value_now"),
        )
        .select("dataset_id", inline(comparisons))
        .filter(col("value_at_lock") != col("value_now"))
    )
