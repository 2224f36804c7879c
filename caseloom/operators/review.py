"""Medical review: review commands, the resulting state, and the text displayed for each section.

A review *entry* is a section's status, note and replacement text. Commands are applied in
``event_id`` order, so they may arrive late, out of order or more than once.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    sort_array,
    struct,
    to_date,
    when,
)

from caseloom.config import Section
from caseloom.functions.common import case_when, epoch_micros, fill_null, strings
from caseloom.operators.groups import (
    first_row_per_group,
    join_sections,
    disable_broadcast,
    with_running_max,
    salted_join,
)
from caseloom.schema import ENTRY_COLUMNS, PENDING, SECTION_KEY

STATUS_BY_ACTION = {"approve": "approved", "flag": "flagged", "edit": "edited"}
FINAL_STATUSES = ("approved", "edited")
DEFAULT_FLAG_NOTE = "flagged during review"

# Pseudo-section for reviewing the analysis figures as a whole. It never blocks a report.
ANALYSIS = "analysis"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


def rejection_reason(sections: Sequence[Section]) -> Column:
    """Return the reason a command is rejected, or null if it is accepted."""
    is_known_section = col("section_name").isin(
        ANALYSIS, *(section.section_name for section in sections)
    )
    action = col("review_action")
    return (
        when(~fill_null(is_known_section, False), "unknown_section")
        .when(~fill_null(action.isin(*STATUS_BY_ACTION), False), "unknown_action")
        .when(
            (action == "edit") & (fill_null("edited_text", "") == ""),
            "edit_without_text",
        )
    )


def filter_accepted_commands(
    events: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    """Return the accepted commands, including duplicates."""
    return events.filter(rejection_reason(sections).isNull())


def refused_commands(events: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Return the deduplicated rejected commands with their rejection ``reason``."""
    rejected = events.withColumn("reason", rejection_reason(sections)).filter(
        col("reason").isNotNull()
    )
    return rejected.distinct()


def commands_to_updates(commands: DataFrame) -> DataFrame:
    """Convert each command to one update per entry column: ``struct<event_id, value>`` or null."""
    action = col("review_action")
    values = {
        "status": case_when(action, STATUS_BY_ACTION),
        "reviewer_notes": coalesce(
            nullif("note", lit("")), when(action == "flag", DEFAULT_FLAG_NOTE)
        ),
        "edited_text": when(action == "edit", col("edited_text")),
    }
    update_cols = [
        when(value.isNotNull(), struct("event_id", value.alias("value"))).alias(name)
        for name, value in values.items()
    ]
    return commands.select(*SECTION_KEY, *update_cols)


def get_latest_updates(updates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest update per section and column, regardless of row order or duplicates."""
    latest_aggs = [F.max(name).alias(name) for name in ENTRY_COLUMNS]
    return updates.groupBy(*SECTION_KEY).agg(*latest_aggs, *extra_aggs)


def updates_to_entries(updates: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert the latest updates to review entries, assuming no previously saved state."""
    return updates.select(
        *SECTION_KEY,
        col("status.value").alias("status"),
        fill_null("reviewer_notes.value", "").alias("reviewer_notes"),
        col("edited_text.value").alias("edited_text"),
        *extra_cols,
    )


def review_state(commands: DataFrame) -> DataFrame:
    """Build review entries from the commands alone, with a count of distinct commands."""
    n_commands = count_distinct("status.event_id").alias("n_commands")
    return updates_to_entries(
        get_latest_updates(commands_to_updates(commands), n_commands), "n_commands"
    )


def apply_commands(saved_entries: DataFrame, commands: DataFrame) -> DataFrame:
    """Upsert the commands' updates into the saved entries, preserving values no command sets."""
    updates = get_latest_updates(commands_to_updates(commands)).select(
        *SECTION_KEY, struct(*ENTRY_COLUMNS).alias("effect")
    )
    merged_cols = {
        name: coalesce(f"effect.{name}.value", name) for name in ENTRY_COLUMNS
    }
    return (
        saved_entries.join(updates, SECTION_KEY, "full")
        .withColumns(merged_cols)
        .fillna({"reviewer_notes": ""})
        .drop("effect")
    )


def add_pending_entries(
    entries: DataFrame, datasets: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    """Return the entries for ``datasets``, adding a pending entry for each section without one."""
    section_names = explode(
        strings(section.section_name for section in sections)
    ).alias("section_name")
    dataset_ids = datasets.select("dataset_id")
    return (
        entries.join(dataset_ids, "dataset_id", "left_semi")
        .join(dataset_ids.select("dataset_id", section_names), SECTION_KEY, "full")
        .fillna({"status": PENDING, "reviewer_notes": ""})
    )


def open_sections(
    entries: DataFrame, datasets: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    """List the non-final report sections of each dataset, formatted as 'name=status, ...'."""
    position = array_position(
        strings(section.section_name for section in sections), col("section_name")
    )
    entry = struct(position, concat_ws("=", "section_name", "status").alias("shown"))
    sorted_labels = sort_array(collect_list(when((position > 0) & ~is_final(), entry)))[
        "shown"
    ]
    entries_by_dataset = add_pending_entries(entries, datasets, sections).groupBy(
        "dataset_id"
    )
    return entries_by_dataset.agg(
        array_join(sorted_labels, ", ").alias("open_sections")
    )


def filter_usable_drafts(
    narratives: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    """Return the drafts that have non-null text and belong to a report section."""
    is_known_section = col("section_name").isin(
        [section.section_name for section in sections]
    )
    return narratives.filter(col("draft_text").isNotNull() & is_known_section)


def get_latest_drafts(narratives: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Return the latest usable draft per section, breaking ties by highest ``draft_id``."""
    newest_first = [desc("generated_at"), desc("draft_id")]
    return first_row_per_group(
        filter_usable_drafts(narratives, sections), SECTION_KEY, newest_first
    )


def is_final() -> Column:
    """Return whether a section's status allows it to be included in a final report."""
    return col("status").isin(*FINAL_STATUSES)


def blocks_finalization() -> Column:
    """Return whether a review gate row blocks its report from being finalized."""
    return (col("shown") == "missing") | ~is_final()


def apply_review_gate(section_drafts: DataFrame, entries: DataFrame) -> DataFrame:
    """Select the text to display for each section and determine which reports can be finalized.

    ``section_drafts`` has one row per dataset and section, with its ``fixed_text`` and its current
    ``draft_text``. Adds the columns ``status``, ``shown``, ``body`` and ``report_ready``.
    """
    text_source = (
        when(isnull("draft_text"), "missing")
        .when(isnotnull("fixed_text"), "fixed")
        .when(~is_final(), "draft")
        .when(col("edited_text") != "", "edited")
        .otherwise("generated")
    )
    body_by_source = {
        "fixed": col("fixed_text"),
        "draft": col("draft_text"),
        "edited": col("edited_text"),
        "generated": col("draft_text"),
    }
    is_report_ready = bool_and(~blocks_finalization()).over(
        Window.partitionBy("dataset_id")
    )
    return (
        join_sections(
            section_drafts,
            entries.select(*SECTION_KEY, "status", "edited_text"),
            "left",
        )
        .fillna({"status": PENDING})
        .withColumn("shown", text_source)
        .withColumns(
            {
                "body": case_when(col("shown"), body_by_source),
                "report_ready": is_report_ready,
            }
        )
    )


def get_final_edits(entries: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Return the edited texts that would be published, aliased to ``draft_text`` for validation."""
    editable_sections = [
        section.section_name for section in sections if section.fixed_text is None
    ]
    is_publishable = (
        is_final()
        & (col("edited_text") != "")
        & col("section_name").isin(editable_sections)
    )
    return entries.filter(is_publishable).select(
        *SECTION_KEY, col("edited_text").alias("draft_text")
    )


def get_first_decisions(drafts: DataFrame, commands: DataFrame) -> DataFrame:
    """Return each reviewed draft's command count, first decision and time to that decision.

    A command is attributed to the draft that was current when it was issued. Drafts and commands
    are unioned into one timeline per section and the latest draft is forward-filled, which avoids
    a range join.
    """
    draft_events = drafts.select(
        *SECTION_KEY, epoch_micros("generated_at").alias("at"), col("draft_id")
    )
    command_events = commands.filter(isnotnull("acted_at")).select(
        *SECTION_KEY, epoch_micros("acted_at").alias("at"), "event_id", "review_action"
    )
    timeline = (
        draft_events.unionByName(command_events, allowMissingColumns=True)
        .groupBy(*SECTION_KEY, "at")
        .agg(
            F.max("draft_id").alias("draft_id"),
            count_distinct("event_id").alias("n_commands"),
            F.min("event_id").alias("event_id"),
            min_by("review_action", "event_id").alias("review_action"),
        )
    )
    hour_bucket = floor(col("at") / _MICROS_PER_HOUR)
    new_draft = when(isnotnull("draft_id"), struct("at", "draft_id"))
    wait_seconds = floor((col("at") - col("draft.at")) / _MICROS_PER_SECOND)
    return (
        with_running_max(timeline, SECTION_KEY, ["at"], hour_bucket, new_draft, "draft")
        .filter(isnotnull("draft") & (col("n_commands") > 0))
        .groupBy(col("draft.draft_id").alias("draft_id"))
        .agg(
            F.sum("n_commands").alias("n_commands"),
            min_by("review_action", "event_id").alias("decision"),
            min_by(wait_seconds, "event_id").alias("wait_seconds"),
        )
    )


def with_decisions(drafts: DataFrame, commands: DataFrame) -> DataFrame:
    """Add ``n_commands``, ``decision`` ('none' without commands) and ``wait_seconds``."""
    joined = drafts.join(get_first_decisions(drafts, commands), "draft_id", "left")
    return joined.fillna({"n_commands": 0, "decision": "none"})


def find_stale_approvals(
    gated_sections: DataFrame, drafts: DataFrame, commands: DataFrame
) -> DataFrame:
    """Find sections that would be published with text generated after their last review."""
    latest_aggs = F.max("event_id").alias("event_id"), max_by(
        "acted_at", "event_id"
    ).alias("acted_at")
    latest_commands = disable_broadcast(
        commands.groupBy(*SECTION_KEY).agg(*latest_aggs)
    )
    reviewed_drafts = (
        salted_join(drafts, latest_commands, SECTION_KEY, salt_by="draft_id")
        .filter(col("generated_at") <= col("acted_at"))
        .groupBy("event_id")
        .agg(F.max(struct("generated_at", "draft_id", "draft_text")).alias("reviewed"))
    )
    return (
        gated_sections.filter(col("shown") == "generated")
        .join(latest_commands, SECTION_KEY)
        .filter(col("acted_at") < col("generated_at"))
        .join(disable_broadcast(reviewed_drafts), "event_id", "left")
        .select(
            *SECTION_KEY,
            "event_id",
            col("draft_id").alias("current_draft_id"),
            col("reviewed.draft_id").alias("reviewed_draft_id"),
            (~col("reviewed.draft_text").eqNullSafe(col("draft_text"))).alias(
                "text_changed"
            ),
        )
    )


def build_review_backlog(gated_sections: DataFrame, today: datetime.date) -> DataFrame:
    """Build the review backlog, with one row per section that blocks its report.

    ``gated_sections`` must include ``passed``, the grounding check result for the current draft.
    """
    is_missing = col("shown") == "missing"
    return gated_sections.filter(blocks_finalization()).select(
        *SECTION_KEY,
        when(is_missing, "missing").otherwise(col("status")).alias("blocker"),
        when(~is_missing, col("passed")).alias("grounding_passed"),
        datediff(lit(today), to_date("generated_at")).alias("days_waiting"),
        count("*").over(Window.partitionBy("dataset_id")).alias("n_blockers"),
    )
