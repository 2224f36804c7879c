"""The review job: merge commands into each dataset's saved state and persist the result."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from caseloom.config import Section
from caseloom.operators.review import (
    filter_accepted_commands,
    apply_commands,
    refused_commands,
)
from caseloom.schema import ENTRY_COLUMNS, SECTION_KEY
from caseloom.sources.review_files import (
    parse_states,
    explode_state_entries,
    serialize_states,
    unreadable_states,
)
from caseloom.sources.scratch import materialize
from caseloom.sources.store import Store, Table

STATES = Table("review_states", key=("dataset_id",))
UNREADABLE_STATES = Table("unreadable_states", owner=STATES)
IMPORTED_STATES = Table("imported_states")
APPLIED_COMMANDS = Table("applied_commands")
REJECTED_COMMANDS = Table("refused_commands", key=("event_id", "turn"))

# Event log commands have turn 0. A direct command reuses the latest event_id and increments turn.
SEQUENCE_KEY = ["event_id", "turn"]
_MIN_EVENT_ID = -(2**63)


class Reviews(NamedTuple):
    """The review ``entries`` of all datasets, except those whose state is ``unreadable``."""

    entries: DataFrame
    unreadable: DataFrame

    def listed(self) -> DataFrame:
        """Return the entries plus a row with status 'unreadable' for each unreadable state."""
        placeholder_exprs = "'' as section_name", "'unreadable' as status"
        unreadable_rows = self.unreadable.selectExpr("dataset_id", *placeholder_exprs)
        return self.entries.drop("section").unionByName(
            unreadable_rows, allowMissingColumns=True
        )


def read_reviews(saved_states: DataFrame, commands: DataFrame | None = None) -> Reviews:
    """Parse the reviews from the JSON in ``saved_states`` and apply any accepted ``commands``."""
    states = materialize(parse_states(saved_states))
    entries = explode_state_entries(states)
    unreadable = unreadable_states(states)
    if commands is not None:
        entries = _exclude_unreadable(apply_commands(entries, commands), unreadable)
    return Reviews(entries, unreadable)


def import_states(saved_states: DataFrame, store: Store) -> DataFrame:
    """Store ``saved_states``, quarantining unreadable ones; return the stored entries."""
    with store.commit() as commit:
        commit.write_all(_build_state_tables(saved_states, read_reviews(saved_states)))
    return read_stored_entries(store)


def apply_reviews(
    saved_states: DataFrame,
    events: DataFrame,
    sections: Sequence[Section],
    store: Store,
) -> DataFrame:
    """Apply an event log of commands idempotently and return the stored entries.

    A state in ``saved_states`` is imported the first time it is readable. Other states are only
    written if they have new commands. Commands are persisted too, so a command or saved state that
    arrives in a later run is still applied in the correct order.
    """
    return _apply_to_store(saved_states, with_log_sequence(events), sections, store)


def apply_direct_command(
    command: DataFrame, sections: Sequence[Section], store: Store
) -> DataFrame:
    """Apply one command issued outside the event log and return the stored entries.

    It is sequenced after all commands already in the store and before all later event ids.
    """
    empty_states = command.select("dataset_id", lit("").alias("state_json")).limit(0)
    return _apply_to_store(
        empty_states, with_next_sequence(command, store), sections, store
    )


def sync_reviews(
    saved_states: DataFrame,
    events: DataFrame,
    sections: Sequence[Section],
    store: Store,
) -> Reviews:
    """Merge new states and commands into the store; return the reviews the review gate must use."""
    apply_reviews(saved_states, events, sections, store)
    return read_reviews(store.read(STATES))


def read_stored_entries(store: Store) -> DataFrame:
    """Return the entries of all readable states in the store."""
    return explode_state_entries(parse_states(store.read(STATES))).select(
        *SECTION_KEY, *ENTRY_COLUMNS
    )


def with_log_sequence(events: DataFrame) -> DataFrame:
    """Complete the ``SEQUENCE_KEY`` of event log commands by setting ``turn`` to 0."""
    return events.withColumn("turn", lit(0))


def with_next_sequence(command: DataFrame, store: Store) -> DataFrame:
    """Assign a direct command the next ``SEQUENCE_KEY`` after all commands in the store."""
    stored_keys = [
        store.read(table).select(*SEQUENCE_KEY)
        for table in (APPLIED_COMMANDS, REJECTED_COMMANDS)
        if store.has(table)
    ]
    max_keys = [df.agg(F.max(struct(*SEQUENCE_KEY))).first()[0] for df in stored_keys]
    event_id, turn = max(filter(None, max_keys), default=(_MIN_EVENT_ID, 0))
    sequence_cols = {"event_id": lit(event_id).cast("bigint"), "turn": lit(turn + 1)}
    return command.withColumns(sequence_cols)


def resequence_commands(commands: DataFrame) -> DataFrame:
    """Replace ``event_id`` with the ``SEQUENCE_KEY`` struct so commands apply in that order."""
    return commands.withColumn("event_id", struct(*SEQUENCE_KEY))


def _apply_to_store(
    saved_states: DataFrame,
    events: DataFrame,
    sections: Sequence[Section],
    store: Store,
) -> DataFrame:
    new_states = store.unseen(saved_states, IMPORTED_STATES, ["dataset_id"])
    new_commands = store.unseen(
        filter_accepted_commands(events, sections), APPLIED_COMMANDS, SEQUENCE_KEY
    )
    base_states = _with_stored_states(
        new_states, store, new_commands.select("dataset_id").distinct()
    )
    commands = new_commands
    if store.has(APPLIED_COMMANDS):
        commands = commands.unionByName(
            store.read(APPLIED_COMMANDS, matching=base_states.select("dataset_id"))
        )

    reviews = read_reviews(base_states, resequence_commands(commands))
    logs = {
        IMPORTED_STATES: _exclude_unreadable(
            new_states.select("dataset_id"), reviews.unreadable
        ),
        APPLIED_COMMANDS: new_commands,
        REJECTED_COMMANDS: refused_commands(events, sections),
    }
    with store.commit() as commit:
        commit.write_all(_build_state_tables(base_states, reviews) | logs)
    return read_stored_entries(store)


def _exclude_unreadable(df: DataFrame, unreadable: DataFrame) -> DataFrame:
    return df.join(unreadable, "dataset_id", "left_anti")


def _with_stored_states(
    states: DataFrame, store: Store, dataset_ids: DataFrame
) -> DataFrame:
    """Union ``states`` with the stored states of any ``dataset_ids`` missing from it."""
    if not store.has(STATES):
        return states
    stored_states = store.read(STATES, matching=dataset_ids).join(
        states, "dataset_id", "left_anti"
    )
    return states.unionByName(stored_states)


def _build_state_tables(
    base_states: DataFrame, reviews: Reviews
) -> dict[Table, DataFrame]:
    """Build the state tables to write. Unreadable or empty states keep their original text."""
    serialized = serialize_states(reviews.entries).withColumnRenamed(
        "state_json", "rewritten"
    )
    states = base_states.join(serialized, "dataset_id", "full").select(
        "dataset_id", coalesce("rewritten", "state_json").alias("state_json")
    )
    return {STATES: states, UNREADABLE_STATES: reviews.unreadable}
