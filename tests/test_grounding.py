"""Tests for number extraction, negation and unsupported claim detection on synthetic text."""

from __future__ import annotations

from pyspark.sql.functions import array_distinct, lit
from caseloom.functions.claims import (
    extract_prefilter_keywords,
    build_search_pattern,
    find_unsupported_claims,
)
from caseloom.functions.text import is_denial, matches, extract_numbers
from caseloom.operators.grounding import check_texts, select_grounding_context
from caseloom.operators.prompts import with_offline_drafts

NUMBER_CASES = {
    "1,024 cases, 99.9% and -3.5.": ["1024", "99.9", "3.5"],
    "2048 or 2,048, 07 or 7, 5.0 or 5": ["2048", "07", "7", "5.0", "5"],
    "1,2345 12,34 1234,567 1,234,5678": [
        "1",
        "2345",
        "12",
        "34",
        "1234",
        "567",
        "5678",
    ],
    "v1.2.3 on 2025-03": ["1.2", "3", "2025", "03"],
    "15-day, 15 Day, 15day, 15\xa0\N{EN DASH} DAY": [],
    "15 days, 115-day, _15-day": ["15", "115"],
    "\N{ARABIC-INDIC DIGIT THREE}": [],
    None: [],
}

NEGATION_CASES = {
    "No batch number was supplied.": True,
    "The dose could NOT be\xa0evaluated": True,
    "no a b c d é f given": True,
    "no a b c d e f g given": False,
    "The weight is unavailable;": True,
    "It cannot be assessed.": True,
    "It cannot be given.": False,
    "No, it was assessed.": False,
    "No follow-up was performed.": False,
    "A piano was given": False,
}

CLAIM_CASES = {
    "For these rashes no organ class was given.": [],
    "Whether hiccups are unexpected cannot be determined here.": [],
    "This spring no corrective action was taken anywhere.": [],
    "Two patients mention dietary restrictions.": [],
    "Sorted by SOC, the skin comes first.": ["system_organ_class"],
    "Drowsiness at night is only to be expected.": ["expectedness"],
    "A suspension followed in the autumn.": ["history_of_actions"],
    "The quiet summer proves the point.": ["safety_conclusion"],
    "No signal was established; a signal is likely.": ["safety_signal"],
    "Most falls were due to A+B (x) 2.5 alone.": ["causality"],
    "Most falls were due to AAB x 2x5 alone.": [],
    "Put <busiest month> here later.": ["chain_of_thought"],
    "The signalé and the ésignal.": [],
    "The signal\N{SUPERSCRIPT TWO} and the _signal.": [],
    "The signal\N{COMBINING ACUTE ACCENT} is marked.": ["safety_signal"],
}


def evaluate_expression(spark, texts, build_expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", build_expression(df.text)).collect())


def broken_rules(rules, limitations):
    def build_expression(text):
        claims = find_unsupported_claims(
            text, lit("A+B (x) 2.5"), lit(list(limitations)), rules
        )
        return array_distinct(claims["rule_name"])

    return build_expression


def test_extracts_numbers(spark):
    assert evaluate_expression(spark, NUMBER_CASES, extract_numbers) == NUMBER_CASES


def test_detects_negation(spark):
    assert evaluate_expression(spark, NEGATION_CASES, is_denial) == NEGATION_CASES


def test_prefilter_keywords_include_only_required_literals():
    expected = {
        r"\bSafety\s+measures?\b": {"measure"},
        r"(?:are|is)(?:\s+generally)?\s+(?:well\s+tolerated|safe)": {
            "tolerated",
            "safe",
        },
        r"@PRODUCT@[-\w\s|)]{0,80}?(?:due|linked) to": {"due", "linked"},
        r"signal|\d+": {"signal", ""},
        r"(?:signal)*": {""},
        r"(?!signal)a": {""},
        r"[^]signal]": {""},
        r"\x41bc": {""},
    }
    assert {regex: extract_prefilter_keywords(regex) for regex in expected} == expected


def test_search_pattern_defers_word_boundary_checks_without_changing_matches(spark):
    assert build_search_pattern(r"\bsignal\b").startswith("(?=signal)")
    text = lit("A Signal, two signals, an ésignal; ab.")
    expected = {
        r"\bsignal\b": ["Signal"],
        r"\bsignals\b|\Bsignal": ["signals", "signal"],
        r"(?:a\b)?+ab": ["ab"],
        r"(?!\b)signal": ["signal"],
    }
    match_cols = [
        matches(text, f"(?iU){build_search_pattern(regex)}") for regex in expected
    ]
    assert list(spark.range(1).select(*match_cols).first()) == list(expected.values())


def test_conditional_rules_require_matching_limitation(spark, config):
    text = "An unexpected withdrawal is a signal."
    violations = evaluate_expression(
        spark, [text], broken_rules(config.claim_rules, ["No EXPECTEDNESS"])
    )
    assert violations[text] == ["expectedness", "safety_signal"]


def test_long_text_is_checked_without_truncation(spark, config):
    text = "No signal was éver given. " * 20_000 + "A signal in 42"
    assert evaluate_expression(spark, [text], broken_rules(config.claim_rules, [""]))[
        text
    ] == ["safety_signal"]
    assert evaluate_expression(spark, [text], extract_numbers)[text] == ["42"]
