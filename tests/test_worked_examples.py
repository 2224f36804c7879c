"""Query tests with hand-computed expected results, covering ties, nulls and thresholds.

All rows, drafts and review events are synthetic.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from hashlib import sha256

import pytest

from caseloom.config import Section
from caseloom.queries import cases, evidence, grounding, metrics, portfolio, review
from tests.support import SIGNAL_RULE, at, dataset_row, report_row, values, write_tables


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner that writes one listing row per override dict, plus extra tables."""

    def run_query(query, *row_overrides, **tables):
        rows = [
            {"row_order": n} | report_row(**row) for n, row in enumerate(row_overrides)
        ]
        return query(spark, write_tables(tmp_path, line_listing=rows, **tables))

    return run_query


def many(n: int, prefix: str, **overrides) -> list[dict]:
    return [{"id": f"{prefix}{i}", **overrides} for i in range(n)]


def test_followup_conflicts(answer):
    followups = [
        {"age": "41", "country": "x"},
        {"age": "41", "sex": None},
        {"country": None},
    ]
    other_case = {"id": "B", "age": "9"}
    result = answer(cases.followup_conflicts, {"country": None}, *followups, other_case)
    assert values(result) == [
        (1, "A", "occurcountry", None, "norland", 2),
        (1, "A", "patient_patientonsetage", "40", "40", 2),
    ]


def test_split_term_candidates(answer):
    def make_rows(n: int, terms: str, outcomes: str = "fatal") -> list[dict]:
        return [{"terms": terms, "outcomes": outcomes}] * n

    at_threshold = (
        make_rows(3, "a, b")
        + make_rows(3, "a")
        + make_rows(9, "c,d")
        + make_rows(1, "c,d", "x,y")
    )
    below_threshold = make_rows(2, "e,f") + make_rows(3, "g,h") + make_rows(4, "g")
    below_threshold += make_rows(8, "i,j") + make_rows(1, "i,j", "x,y")
    result = answer(cases.split_term_candidates, *at_threshold, *below_threshold)
    assert values(result) == [("a", "b", 3, 3, 6), ("c", "d", 10, 9, 10)]


def test_expedited_case_audit(answer):
    result = answer(
        cases.expedited_case_audit,
        {"id": "A", "seriousnessdeath": "yes", "seriousnessother": "yes"},
        {"id": "B", "outcomes": "recovered", "seriousnessdisabling": "Yes"},
        {"id": "B", "seriousnessdeath": "yes"},
        {"id": "C", "serious": None, "outcomes": "recovered,fatal"},
    )
    assert values(result) == [
        (1, "serious", "yes", 2, 1, 0, 0, 0, 0, 1, 1, 1),
        (1, "unknown", "yes", 1, 0, 0, 0, 0, 0, 0, 1, 0),
    ]


def test_case_audit_sample(answer):
    def sort_ids_by_hash(n: int, prefix: str) -> list[str]:
        ids = [row["id"] for row in many(n, prefix)]
        return sorted(
            ids, key=lambda case_id: sha256(f"audit:{case_id}".encode()).hexdigest()
        )

    result = answer(
        cases.case_audit_sample, *many(21, "s"), *many(20, "u", serious=None)
    )
    assert values(
        result, "seriousness", "draw_no", "safetyreportid", "stratum_size"
    ) == [
        ("serious", 1, sort_ids_by_hash(21, "s")[0], 21),
        ("serious", 2, sort_ids_by_hash(21, "s")[1], 21),
        ("unknown", 1, sort_ids_by_hash(20, "u")[0], 20),
    ]


def test_normalization_report(answer):
    result = answer(
        cases.normalization_report,
        {"terms": "a,,b,c", "country": None, "primarysource_reportercountry": "XA"},
        {"outcomes": "x,y", "country": None, "age": None},
        {"id": "B", "country": None, "unit": "decade"},
        {"dataset_id": 2, "id": None, "terms": None, "country": None},
    )
    assert values(result) == [
        (1, 3, 5, 2, 2, 1, 3, 2, 2, 1, 1),
        (2, 1, 0, 1, 0, 1, 1, 0, 0, 0, 0),
    ]


def test_case_distributions(answer):
    result = answer(
        metrics.case_distributions,
        {"id": "A", "sex": "MALE", "country": "alpha"},
        {"id": "A", "sex": "female"},
        {"id": "B", "sex": "male", "country": "XA"},
        {"id": "C", "sex": None, "country": None},
        {"id": "D", "country": "unknown"},
    )
    filtered = result.filter("dimension in ('sex', 'country')")
    assert values(filtered, "dimension", "rank_no", "label", "n_cases") == [
        *(
            ("country", 1, "unknown", 2),
            ("country", 2, "XA", 1),
            ("country", 3, "alpha", 1),
        ),
        *(("sex", 1, "male", 2), ("sex", 2, "female", 1), ("sex", 3, "unknown", 1)),
    ]


def test_outcome_distribution(answer):
    rows = {"terms": "a,b,c", "outcomes": " unknown,Unknown"}, {
        "outcomes": "fatal,surplus"
    }
    assert values(answer(metrics.outcome_distribution, *rows)) == [
        (1, "Unknown", 1, 2),
        (1, "fatal", 1, 3),
        (1, "unknown", 2, 1),
    ]


def test_top_serious_reactions(answer):
    rows = {"serious": "not serious", "terms": "x,x,x"}, {
        "serious": " serious",
        "terms": "z,z",
    }
    result = answer(
        metrics.top_serious_reactions, *rows, {"terms": ",".join("jihgfedcbA")}
    )
    assert values(result, "rank_no", "term") == list(enumerate("zAbcdefghi", start=1))


def test_reaction_tabulation(answer):
    result = answer(
        metrics.reaction_tabulation,
        {"terms": "Ache,Ache"},
        {"serious": "not serious", "date": "20241231", "outcomes": "Fatal"},
        {"id": None, "serious": "?", "date": None, "terms": "Ache,ache"},
    )
    assert values(result) == [
        (1, "Ache", 4, 2, 1, 1, 2, 1, date(2024, 12, 31)),
        (1, "ache", 1, 0, 0, 1, 0, 0, None),
    ]


def test_trend_highlights(answer):
    counts = {"01": 3, "02": 1, "04": 3, "05": 1, "06": 3}
    rows = [
        row
        for month, n in counts.items()
        for row in many(n, month, date=f"2025{month}01")
    ]
    assert values(answer(metrics.trend_highlights, *rows, {"dataset_id": 2})) == [
        (1, "2025-02", 1, "2025-01", 3, "2025-04", 2, "2025-02", -2),
        (2, "2025-01", 1, "2025-01", 1, None, None, None, None),
    ]


def test_product_monthly_volume(answer):
    rows = [
        *many(2, "a", date="20240131"),
        {"dataset_id": 2, "id": "a0", "date": "20240601"},
    ]
    rows += [{"dataset_id": 2, "id": "b"}, {"id": "c", "date": None}, {"id": "c"}]
    rows += [{"dataset_id": 3}]
    result = answer(
        portfolio.product_monthly_volume, *rows, datasets=map(dataset_row, (1, 2))
    )
    assert values(result.drop("product_name")) == [
        ("2024-01", 2, 2, 2, 2),
        ("2024-02", 0, -2, 2, 2),
        *((f"2024-{month:02d}", 0, 0, 2, 2) for month in range(3, 13)),
        ("2025-01", 1, 1, 1, 3),
    ]


def test_period_comparison(answer):
    periods = [dataset_row(9, locked_at=at(-1)), *map(dataset_row, (1, 2, 3))]
    rows = (
        {"dataset_id": 9, "terms": "a,a"},
        {"dataset_id": 3, "terms": "a,b"},
        {"dataset_id": 7},
    )
    assert values(answer(portfolio.period_comparison, *rows, datasets=periods)) == [
        (1, "a", 0, 2, 2, False),
        (3, "a", 1, 0, 3, False),
        (3, "b", 1, 0, 1, True),
        (9, "a", 2, None, 2, True),
    ]


def test_case_cube(answer):
    other_case = {
        "dataset_id": 2,
        "sex": "FEMALE",
        "country": "all",
        "date": None,
        "serious": None,
    }
    cube = answer(portfolio.case_cube, {}, other_case)
    assert cube.count() == 4 * 1 + 12 * 2
    assert values(cube.filter("summed_over in (7, 13, 14, 15)")) == [
        (7, "2025", "all", "all", "all", 1, 1, 1),
        (7, "unknown", "all", "all", "all", 1, 0, 1),
        (13, "all", "all", "female", "all", 2, 1, 2),
        (14, "all", "all", "all", "all", 1, 0, 1),
        (14, "all", "all", "all", "norland", 1, 1, 1),
        (15, "all", "all", "all", "all", 2, 1, 2),
    ]


def test_reporting_ratios(answer):
    rows = many(3, "a", terms="Ache,Itch,Ache")
    rows += [{"id": "b", "terms": "x"}, {"id": "c", "terms": ""}]
    rows += [*many(2, "a", dataset_id=2), *many(6, "b", dataset_id=2, terms="y")]
    datasets = [dataset_row(1), dataset_row(2, product_name="Otherol")]
    assert values(answer(portfolio.reporting_ratios, *rows, datasets=datasets)) == [
        ("Examplol", "Ache", 3, 1, 2, 6, 3.0, 9.0),
        ("Examplol", "Itch", 3, 1, 0, 8, None, None),
        ("Otherol", "y", 6, 2, 0, 4, None, None),
    ]


@pytest.mark.parametrize(("n_cases", "reached"), [(10_000, 4), (10_001, 1)])
def test_frequent_reaction_sets(answer, n_cases, reached):
    rows = [
        *many(10, "a", terms="c,B"),
        *many(10, "a", terms="a"),
        *many(9, "b", terms="x,y"),
    ]
    rows += [{"id": "c", "terms": "a,c,a"}, *many(n_cases - 20, "none", terms=None)]
    itemsets = [("a,c", 2, 11), ("B,a", 2, 10), ("B,c", 2, 10), ("B,a,c", 3, 10)][
        :reached
    ]
    expected = sorted((*itemset, itemset[2] / n_cases) for itemset in itemsets)
    assert values(answer(portfolio.frequent_reaction_sets, *rows)) == expected


@pytest.fixture(scope="module")
def reviewed(tmp_path_factory) -> str:
    """Write test tables: dataset 1 has two cases dated 2025-01-15, 2 is invalid, 3 unregistered."""
    evidence_ids = [
        "case.total_cases",
        "case.serious_cases",
        "case.period_start",
        "case.serious_pct",
    ]
    sections = [
        Section("totals", 1, "Totals", evidence_ids),
        Section("serious_alerts", 2, "Alerts", ["react.top_reactions"]),
        Section("closing", 3, "Closing", fixed_text="The end."),
    ]
    drafts = [
        (1, 1, "totals", "small", "2 cases", at(0)),
        (2, 1, "totals", "small", "A signal in 7", at(5)),
        (3, 1, "totals", None, "2 in 2025, 2 of 9", at(5)),
        (4, 1, "totals", "small", None, at(9)),
        (5, 1, "serious_alerts", "unknown", "A signal", at(24 * 547)),
        (6, 2, "totals", "small", "", at(0)),
        (7, 2, "totals", "small", "", at(3)),
        (8, 3, "Totals", "small", "1", at(0)),
    ]
    events = [
        (10, 1, "totals", "flag", None, None, at(-1)),
        (11, 1, "totals", "flag", None, None, at(2.0002)),
        (11, 1, "totals", "flag", None, None, at(2.0002)),
        (12, 1, "totals", "approve", None, None, at(5)),
        (13, 1, "totals", "approve", None, None, at(1)),
        (14, 2, "totals", "approve", None, None, at(0)),
        (15, 2, "serious_alerts", "edit", None, "Fine", None),
        (16, 2, "serious_alerts", "edit", None, "A signal in 8 and 10", None),
        (17, 1, "serious_alerts", "edit", None, "6", None),
        (18, 1, "serious_alerts", "flag", None, None, None),
        (19, 1, "closing", "edit", None, "6", None),
    ]
    draft_columns = (
        "draft_id dataset_id section_name model_name draft_text generated_at"
    )
    event_columns = (
        "event_id dataset_id section_name review_action note edited_text acted_at"
    )
    rows = [{"id": "A"}, {"id": "B"}, {"dataset_id": 2, "id": None}]
    return write_tables(
        tmp_path_factory.mktemp("reviewed"),
        line_listing=[
            report_row(row_order=n, terms=None, **row) for n, row in enumerate(rows)
        ],
        datasets=map(dataset_row, (1, 2)),
        report_sections=map(asdict, sections),
        claim_rules=[asdict(SIGNAL_RULE)],
        narratives=[dict(zip(draft_columns.split(), draft)) for draft in drafts],
        review_events=[dict(zip(event_columns.split(), event)) for event in events],
        review_files=[],
    )


def test_draft_decisions(spark, reviewed):
    assert values(review.draft_decisions(spark, reviewed)) == [
        (1, 2, "flag", 7200),
        (2, 0, "none", None),
        (3, 1, "approve", 0),
        (5, 0, "none", None),
        (6, 1, "approve", 0),
        (7, 0, "none", None),
    ]


def test_stale_approvals(spark, reviewed):
    assert values(review.stale_approvals(spark, reviewed)) == [
        (1, "totals", 13, 3, 1, True),
        (2, "totals", 14, 7, 6, False),
    ]


def test_review_backlog(spark, reviewed):
    assert values(review.review_backlog(spark, reviewed)) == [
        (1, "closing", "missing", None, None, 2),
        (1, "serious_alerts", "flagged", False, -1, 2),
    ]


def test_number_traceability(spark, reviewed):
    format_provenance = "case_metrics.{}() v1.0.0 dataset:01010101".format
    result = grounding.number_traceability(spark, reviewed)
    assert values(result, "draft_id", "number_text", "evidence_id", "provenance") == [
        (3, "2", "case.serious_cases", format_provenance("case.serious_cases")),
        (3, "2", "case.total_cases", format_provenance("case.total_cases")),
        (3, "2025", "case.period_start", format_provenance("case.period_start")),
        (3, "9", "untraced", None),
    ]


def test_evidence_coverage(spark, reviewed):
    assert values(grounding.evidence_coverage(spark, reviewed)) == [
        (3, "case.period_start", 3, 1, "partial"),
        (3, "case.serious_cases", 1, 1, "full"),
        (3, "case.serious_pct", 1, 0, "none"),
        (3, "case.total_cases", 1, 1, "full"),
        (5, "react.top_reactions", 0, 0, "no_numbers"),
        (7, "case.period_start", 0, 0, "no_numbers"),
        *(
            (7, f"case.{name}", 1, 0, "none")
            for name in ("serious_cases", "serious_pct")
        ),
        (7, "case.total_cases", 1, 0, "none"),
    ]


def test_model_scorecard(spark, reviewed):
    assert values(grounding.model_scorecard(spark, reviewed)) == [
        ("small", "totals", 5, 3, 4, 1, 1, 0.8, 1, 1),
        ("unknown", "serious_alerts", 1, 0, 0, 0, 1, 0.0, 0, 0),
        ("unknown", "totals", 1, 0, 0, 1, 0, 0.0, 1, 0),
    ]


def test_missing_evidence(spark, reviewed):
    missing_metrics = ("period_start", "serious_cases", "serious_pct", "total_cases")
    assert values(evidence.missing_evidence(spark, reviewed)) == [
        (1, "serious_alerts", "listing.expedited_case_ids", "not_computed"),
        *((2, "totals", f"case.{name}", "not_computed") for name in missing_metrics),
        (3, "Totals", "", "unknown_section"),
    ]


def test_edited_text_grounding(spark, reviewed):
    assert values(grounding.edited_text_grounding(spark, reviewed)) == [
        (2, "serious_alerts", False, "10, 8", 1, "signal_talk")
    ]
