"""Tests for persisted review states and the review job. All malformed documents are synthetic."""

from __future__ import annotations

import json

from caseloom.plans import review
from caseloom.sources.review_files import (
    parse_states,
    explode_state_entries,
    unreadable_states,
)
from tests.support import table, values

MALFORMED_STATES = [
    *(
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "7",
        "{} {}",
        "{} x",
        "{},",
        "{}}",
        "{'reviews': {}}",
    ),
    '{}, "extra": {}',
    '{"reviews": {"a": {"section": "a"}}}],"x":[1',
    '{"reviews": {"a": {"section": "a"}}}],"closed":true} junk',
    '{}],"states":[{}',
    '{"reviews": null}',
    '{"reviews": []}',
    '{"reviews": ""}',
    '{"reviews": {"a": null}}',
    '{"reviews": {"a": ""}}',
    '{"reviews": {"a": "{\\"section\\": \\"a\\"}"}}',
    '{"reviews": {"a": [{"section": "a"}]}}',
    '{"reviews": {"a": {}}}',
    '{"reviews": {"a": {"section": 1}}}',
    '{"reviews": {"a": {"Section": "a"}}}',
    '{"reviews": {"a": {"section": null}}}',
    '{"reviews": {"a": {"section": "a", "status": null}}}',
    '{"reviews": {"a": {"section": "a", "status": "done"}}}',
    '{"reviews": {"a": {"section": "a", "status": ["pending"]}}}',
    '{"reviews": {"a": {"section": "a", "reviewer_notes": null}}}',
    '{"reviews": {"a": {"section": "a", "edited_text": false}}}',
    '{"reviews": {"a": {"section": "a"}, "b": 3, "c": {"section": "c"}}}',
    '{"reviews": {"a": {"section": "a",}}}',
    '{"reviews": {"a": {"section": "raw\nbreak"}}}',
    '{"reviews": {"a": {"section": "a"}}',
]


def states(spark, documents):
    return table(
        spark,
        "review_files",
        ({"dataset_id": n, "state_json": doc} for n, doc in documents),
    )


def log(spark, *events):
    columns = (
        "event_id",
        "dataset_id",
        "section_name",
        "review_action",
        "note",
        "edited_text",
    )
    return table(
        spark, "review_events", (dict(zip(columns, event)) for event in events)
    )


def test_malformed_states_are_reported_as_unreadable(spark):
    parsed = parse_states(states(spark, enumerate(MALFORMED_STATES)))
    assert values(unreadable_states(parsed), "state_json") == sorted(MALFORMED_STATES)


def test_parse_states_handles_defaults_extra_fields_and_duplicate_keys(spark):
    documents = [
        " {} \n",
        '{"reviews": {}, "Reviews": 1, "corrupt": 2}',
        '{"reviews": {"a": {"section": "x", "more": {"k": 1, "k": 2}}}}',
        '{"reviews": {"a": {"status": 1}, "a": {"section": "", "status": 1, "status": "flagged"}}}',
        '{"reviews": {"a": {"section": "a", "edited_text": "null", "reviewer_notes": "\\u00e9"}}}',
    ]
    parsed = parse_states(states(spark, enumerate(documents)))
    assert unreadable_states(parsed).isEmpty()
    assert values(explode_state_entries(parsed).drop("section")) == [
        (2, "a", "pending", "", None),
        (3, "a", "flagged", "", None),
        (4, "a", "pending", "é", "null"),
    ]


def test_imported_states_round_trip_unchanged(spark, store):
    special_chars = 'A "quote", a \\, \r\n\t\0 and \N{PILL}'
    entry = {
        "section": "other",
        "status": "edited",
        "reviewer_notes": " ",
        "edited_text": special_chars,
    }
    state = {"reviews": {special_chars: entry, "": entry | {"edited_text": None}}}
    review.import_states(states(spark, [(1, json.dumps(state)), (2, "{")]), store)
    stored = dict(values(store.read(review.STATES)))
    assert json.loads(stored[1]) == state and stored[2] == "{"
    assert values(store.read(review.UNREADABLE_STATES)) == [(2, "{")]
