"""Tests for the physical plans of queries that scan the line listing, the only very large table."""

from __future__ import annotations

import re

import pytest

from caseloom.queries import (
    cases,
    evidence,
    grounding,
    intake,
    metrics,
    portfolio,
    reports,
)

# Each entry is (query, expected line listing scans, maximum shuffles).
PLAN_BUDGETS = [
    (intake.invalid_cells, 1, 0),
    (cases.normalize_rows, 1, 0),
    (cases.reaction_table, 1, 0),
    (cases.case_table, 1, 1),
    (cases.expedited_case_audit, 1, 2),
    (cases.normalization_report, 1, 2),
    (metrics.top_reactions, 1, 2),
    (metrics.case_distributions, 1, 3),
    (portfolio.case_cube, 1, 3),
    (evidence.section_prompts, 2, 6),
    (grounding.grounding_verdict, 2, 7),
    (reports.report_tables, 2, 6),
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(("query", "scans", "shuffles"), PLAN_BUDGETS)
def test_plans_stay_within_budget_and_avoid_expensive_operators(
    plan_of, query, scans, shuffles
):
    plan = plan_of(query)
    assert len(re.findall(r"Location: .*line_listing", plan)) == scans
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_plan_prunes_columns_and_partially_deduplicates_before_shuffle(plan_of):
    plan = plan_of(metrics.monthly_trend)
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "IsNotNull(safetyreportid)" in plan
    columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert columns == ["row_order", "dataset_id", "safetyreportid", "receivedate"]
