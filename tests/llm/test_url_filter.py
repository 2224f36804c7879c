"""Compare URL classification with a brute-force scan of the rules. All hosts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from caseloom.llm.url_filter import build_cascade, is_listed, classify_urls
from tests.llm.corpus import (
    collect_multiset,
    make_df,
    with_conflicting_columns,
    forbid_python_workers,
)

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "org/no-scheme",
    "://",
    "https://a.org",
    "https://a.org?x=/y#z",
    "https://notorg/",
    "HTTP://WWW.É.Org/Path\nmore?to=http://b.com/",
    "https://a.org:8080/",
    "https://" + "sub." * 5000 + "org/" + "x" * 100_000,
]


def expected_filter_results(pages, rules) -> Counter:
    results = Counter()
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        results[page_id, host, path, rule, verdict] += 1
    return results


@pytest.mark.parametrize(
    ("rules_per_cascade", "shapes"), [(1000, 1000), (70, 1000), (1000, 25)]
)
def test_longest_matching_rule_takes_precedence(
    spark, monkeypatch, rules_per_cascade, shapes
):
    monkeypatch.setattr("caseloom.llm.url_filter.MAX_RULE_SHAPES", shapes)
    rng = random.Random(2)

    def random_host_and_path() -> tuple[str, str]:
        labels = [*rng.choices("abcd", k=rng.randint(0, 3)), rng.choice(["org", "com"])]
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(1, 5)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    rules += [
        ("org", "/", "allow"),
        ("com", "/x", "allow"),
        ("com", "/x", "block"),
        rules[0],
    ]
    pages = [
        (n, "https://{}{}?q=1".format(*random_host_and_path())) for n in range(3000)
    ]
    pages += [pages[0], *((None, url) for url in EDGE_CASE_URLS)]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("org", "/x", None)]
    input_dfs = with_conflicting_columns(make_df(spark, pages, PAGES)), make_df(
        spark, rules + invalid_rules, RULES
    )
    with forbid_python_workers(spark):
        classified_df = classify_urls(*input_dfs, rules_per_cascade=rules_per_cascade)
        assert collect_multiset(classified_df) == expected_filter_results(pages, rules)
    assert not re.search(
        "Join|Exchange", classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_later_cascade_levels_eliminate_false_positives(spark):
    universe_df = spark.range(30_000).toDF("key")
    levels = build_cascade(universe_df.filter("key % 50 = 0"), universe_df, n_hashes=2)

    def count_misclassified(active_levels) -> int:
        key = col("key")
        return universe_df.filter(
            is_listed(active_levels, key) != (key % 50 == 0)
        ).count()

    assert (
        len(levels) > 2
        and count_misclassified(levels[:1]) > 100
        and count_misclassified(levels) == 0
    )


def test_handles_empty_inputs_and_null_rule_path(spark):
    pages_df = make_df(spark, [(1, "a://b.org")], PAGES)
    rules_df = make_df(spark, [("ORG", None, "allow")], RULES)
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
    assert classify_urls(pages_df, rules_df.limit(0), "block").collect() == [
        (1, "b.org", "", None, "block")
    ]
    assert classify_urls(pages_df, rules_df, "block").collect() == [
        (1, "b.org", "", "org", "allow")
    ]
