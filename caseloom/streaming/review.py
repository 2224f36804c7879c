"""Streaming jobs over drafts and review commands: verdicts, review state and overdue reviews."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    to_date,
    when,
)

from caseloom.config import ClaimRule, Section
from caseloom.functions.common import epoch_micros
from caseloom.operators import review
from caseloom.operators.grounding import judge_drafts
from caseloom.operators.groups import salted_join, skew_join
from caseloom.schema import ENTRY_COLUMNS, SECTION_KEY
from caseloom.sources.scratch import materialize
from caseloom.sources.store import Commit, Store, Table
from caseloom.streaming.runtime import StreamingJob

REVIEW_DEADLINE = datetime.timedelta(hours=72)

REVIEW_EFFECTS = Table("review_effects", key=tuple(SECTION_KEY))
REJECTED_COMMANDS = Table("refused_commands", key=("event_id",))

DRAFT_VERDICTS = Table("draft_verdicts")
UNCHECKED_DRAFTS = Table("unchecked_drafts")
SECTION_COUNTS = Table("section_tallies")

TIMELINE = Table("review_timeline")
DRAFT_DEADLINES = Table("draft_deadlines", key=("draft_id",))

_TIME_BUCKET_KEY = [*SECTION_KEY, "slot"]
_DRAFT_COLUMNS = ["draft_id", *SECTION_KEY, "due_date"]
_TIMELINE_SCHEMA = (
    "dataset_id bigint, section_name string, slot bigint, draft_id bigint, due_date date, "
    "first_at bigint, last_at bigint"
)


def maintain_review_state(
    events: DataFrame, sections: Sequence[Section], store: Store
) -> StreamingJob:
    """Upsert each section's review entry and write rejected commands to a separate table.

    Each stored value includes the id of the command that set it, so a late or duplicate command can
    never overwrite a newer one.
    """
    updates = review.commands_to_updates(
        review.filter_accepted_commands(events, sections)
    )
    validated = events.withColumn("reason", review.rejection_reason(sections))
    rejected = validated.filter(isnotnull("reason")).select(
        struct("*").alias("refused")
    )
    latest = (
        updates.unionByName(rejected, allowMissingColumns=True)
        .groupBy(*SECTION_KEY, "refused")
        .agg(*(F.max(name).alias(name) for name in ENTRY_COLUMNS))
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.write_all(
            {
                REVIEW_EFFECTS: batch_df.filter(isnull("refused")).drop("refused"),
                REJECTED_COMMANDS: batch_df.filter(isnotnull("refused")).select(
                    "refused.*"
                ),
            }
        )

    return StreamingJob(latest, store, process_batch, reads_once=False)


def get_review_entries(store: Store) -> DataFrame:
    """Return the current review entries, each with the id of its latest command."""
    last_event_id = col("status.event_id").alias("last_event_id")
    return review.updates_to_entries(store.read(REVIEW_EFFECTS), last_event_id)


def check_drafts(
    drafts: DataFrame, evidence: DataFrame, rules: Sequence[ClaimRule], store: Store
) -> StreamingJob:
    """Write a grounding verdict for each incoming draft, and per-section counts for each batch.

    ``evidence`` is materialized once, when this function is called. It is never broadcast, because
    its size on disk greatly underestimates its size in memory.
    """
    evidence = materialize(evidence)
    evidence_keys = evidence.select(*SECTION_KEY, lit(True).alias("is_known"))
    skip_reason = when(isnull("draft_text"), "no_text").when(
        isnull("is_known"), "no_evidence"
    )
    latest = struct("generated_at", "draft_id", "passed", "bad_numbers", "broken_rules")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        drafts_with_text = batch_df.filter(isnotnull("draft_text"))
        checked = judge_drafts(drafts_with_text, evidence, rules, may_broadcast=False)
        joined = skew_join(
            batch_df,
            evidence_keys,
            SECTION_KEY,
            ["draft_id"],
            "left",
            may_broadcast=False,
        )
        unchecked = joined.withColumn("reason", skip_reason)
        verdicts, _ = commit.write_all(
            {
                DRAFT_VERDICTS: checked.drop("draft_text"),
                UNCHECKED_DRAFTS: unchecked.filter(isnotnull("reason")).drop(
                    "is_known"
                ),
            }
        )
        counts = verdicts.select(
            *SECTION_KEY,
            lit(1).alias("n_drafts"),
            (~col("passed")).cast("int").alias("n_failed"),
            latest.alias("latest"),
        )
        commit.write(SECTION_COUNTS, _aggregate_section_counts(counts))

    return StreamingJob(drafts, store, process_batch)


def get_section_verdicts(store: Store) -> DataFrame:
    """Return each section's total and failed draft counts, and its latest draft's verdict."""
    sections = _aggregate_section_counts(store.read(SECTION_COUNTS))
    return sections.select(*SECTION_KEY, "n_drafts", "n_failed", "latest.*").drop(
        "generated_at"
    )


def track_review_deadlines(
    drafts: DataFrame,
    events: DataFrame,
    sections: Sequence[Section],
    store: Store,
    deadline: datetime.timedelta = REVIEW_DEADLINE,
) -> StreamingJob:
    """Track whether each draft was followed by a review command within ``deadline``.

    Event time is split into buckets as long as the deadline. A draft's review window covers the end
    of its own bucket and the start of the next, so each batch only needs the first and last command
    per bucket. These and the drafts are written to ``TIMELINE``, which a second stream self-joins.
    """
    bucket_micros = deadline // datetime.timedelta(microseconds=1)
    draft_times = review.filter_usable_drafts(drafts, sections).select(
        *SECTION_KEY,
        epoch_micros("generated_at").alias("at"),
        "draft_id",
        to_date(col("generated_at") + deadline).alias("due_date"),
    )
    command_times = (
        review.filter_accepted_commands(events, sections)
        .filter(isnotnull("acted_at"))
        .select(*SECTION_KEY, epoch_micros("acted_at").alias("at"))
    )
    bucket = col("at") - pmod("at", lit(bucket_micros))
    timeline = draft_times.unionByName(
        command_times, allowMissingColumns=True
    ).withColumn("slot", bucket)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        bounds = F.min("at").alias("first_at"), F.max("at").alias("last_at")
        commit.write(
            TIMELINE,
            batch_df.groupBy(*_TIME_BUCKET_KEY, "draft_id", "due_date").agg(*bounds),
        )

    return StreamingJob(
        timeline,
        store,
        process_batch,
        followers=[_match_commands(store, bucket_micros)],
    )


def get_overdue_drafts(store: Store) -> DataFrame:
    """Return the drafts that have no on-time review command so far, with their due dates."""
    return (
        store.below("matched")
        .read(DRAFT_DEADLINES)
        .filter("not is_timely")
        .select(*_DRAFT_COLUMNS)
    )


def _match_commands(store: Store, bucket_micros: int) -> StreamingJob:
    """Insert each draft into ``DRAFT_DEADLINES`` and update it when an on-time command matches."""
    timeline = store.stream(TIMELINE, _TIMELINE_SCHEMA)
    drafts = timeline.filter(isnotnull("draft_id")).withColumnRenamed("first_at", "at")
    candidate_buckets = explode(array("slot", col("slot") - bucket_micros)).alias(
        "slot"
    )
    command_ranges = timeline.filter(isnull("draft_id")).select(
        *SECTION_KEY, candidate_buckets, "first_at", "last_at"
    )
    pairs = salted_join(
        drafts.drop("last_at"), command_ranges, _TIME_BUCKET_KEY, salt_by="draft_id"
    )
    on_time = pairs.filter(
        col("at").between(col("first_at") - bucket_micros, col("last_at"))
    )
    updates = drafts.select(*_DRAFT_COLUMNS, lit(False).alias("is_timely"))
    updates = updates.union(on_time.select(*_DRAFT_COLUMNS, lit(True)))

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        statuses = batch_df.groupBy(*_DRAFT_COLUMNS).agg(
            bool_or("is_timely").alias("is_timely")
        )
        commit.write(DRAFT_DEADLINES, statuses)

    return StreamingJob(updates, store.below("matched"), process_batch, mode="append")


def _aggregate_section_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SECTION_KEY).agg(
        F.sum("n_drafts").alias("n_drafts"),
        F.sum("n_failed").alias("n_failed"),
        F.max("latest").alias("latest"),
    )
