"""Tests for the broadcasts, shuffles and rescans that jobs perform. All drafts are synthetic."""

from __future__ import annotations

import re

import pytest

from caseloom.operators import groups, review
from caseloom.operators.evidence import filter_to_data_lock
from caseloom.queries.review import stale_approvals
from caseloom.session import repartition_evenly
from caseloom.streaming.review import (
    UNCHECKED_DRAFTS,
    check_drafts,
    get_section_verdicts,
)
from caseloom.streaming.runtime import replay
from tests.support import (
    at,
    to_multiset,
    dataset_row,
    capture_executed_plans,
    report_row,
    table,
    values,
)


def draft(draft_id: int, **changes) -> dict:
    row = {
        "dataset_id": 1,
        "section_name": "trends",
        "draft_text": f"Draft {draft_id}.",
    }
    return row | {"draft_id": draft_id, "generated_at": at(draft_id)} | changes


@pytest.fixture
def large(spark):
    """Return a session that plans as if every table were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def count_column_shuffles(column: str, plans: list[str]) -> int:
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "\n".join(plans)))


def test_find_stale_approvals_does_not_broadcast(spark):
    drafts_df = table(spark, "narratives", [draft(1), draft(3)])
    approval = {
        "event_id": 7,
        "dataset_id": 1,
        "section_name": "trends",
        "acted_at": at(2),
    }
    review_gate_df = drafts_df.filter("draft_id = 3").selectExpr(
        "*", "'generated' as shown"
    )
    with capture_executed_plans(spark) as plans:
        stale_df = review.find_stale_approvals(
            review_gate_df, drafts_df, table(spark, "review_events", [approval])
        )
        assert values(stale_df) == [(1, "trends", 7, 3, 1, True)]
    assert "BroadcastExchange" not in "".join(plans)


def test_streaming_draft_check_does_not_broadcast_evidence(spark, store, config):
    evidence_df = spark.createDataFrame(
        [(1, "trends", "Examplol", [], ["1"])],
        "dataset_id bigint, section_name string, product_name string, "
        "limitations array<string>, allowed_numbers array<string>",
    )
    drafts = [draft(1), draft(2), draft(3, dataset_id=2), draft(4, draft_text=None)]
    with capture_executed_plans(spark) as plans:
        draft_stream = replay(table(spark, "narratives", drafts), batches=1)
        check_drafts(draft_stream, evidence_df, config.claim_rules, store).catch_up()
    assert "BroadcastExchange" not in "".join(plans)
    assert values(get_section_verdicts(store)) == [
        (1, "trends", 2, 1, 2, False, "2", "")
    ]
    unchecked = values(store.read(UNCHECKED_DRAFTS), "draft_id", "reason")
    assert unchecked == [(3, "no_evidence"), (4, "no_text")]


def test_join_sections_matches_equi_join_with_null_and_duplicate_keys(large):
    join_keys = (
        "nullif(id % 5, 4) as dataset_id",
        "string(nullif(id % 3, 2)) as section_name",
    )
    left_df = large.range(40).selectExpr(*join_keys, "id as a")
    right_df = large.range(40).filter("id % 15 < 9").selectExpr(*join_keys, "id as b")
    for how in ("inner", "left"):
        expected_df = left_df.join(right_df, ["dataset_id", "section_name"], how)
        assert to_multiset(groups.join_sections(left_df, right_df, how)) == to_multiset(
            expected_df
        )


def test_review_gate_does_not_reshuffle_prepartitioned_sections(large):
    drafts_df = table(large, "narratives", [draft(1)]).selectExpr(
        "*", "string(null) as fixed_text"
    )
    events_df = table(
        large, "review_events", [{"dataset_id": 1, "section_name": "trends"}]
    )
    approved_df = events_df.selectExpr("*", "'approved' as status")
    with capture_executed_plans(large) as plans:
        review_gate_df = review.apply_review_gate(
            repartition_evenly(drafts_df, "dataset_id"), approved_df
        )
        assert values(review_gate_df, "body", "report_ready") == [("Draft 1.", True)]
    assert count_column_shuffles("draft_text", plans) == 1


def test_data_lock_filter_does_not_replicate_datasets_on_each_action(spark):
    report_dates = [(1, at(1)), (1, at(3)), (1, None), (2, at(1))]
    rows = [
        report_row(row_order=n, dataset_id=dataset_id, report_date=date)
        for n, (dataset_id, date) in enumerate(report_dates)
    ]
    datasets_df = table(spark, "datasets", [dataset_row(locked_at=at(2))])
    filtered_df = filter_to_data_lock(table(spark, "line_listing", rows), datasets_df)
    with capture_executed_plans(spark) as plans:
        assert values(filtered_df, "row_order") == [0, 2]
    assert "explode" not in "".join(plans)
