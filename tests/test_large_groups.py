"""Tests that operators return exact results and keep partitions balanced under data skew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from caseloom.operators import duplicates, groups
from caseloom.operators.components import connected_components
from caseloom.schema import TERMS
from tests.support import to_multiset, listing, values


def largest_task_share(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return partition_sizes[-1] / sum(partition_sizes)


def make_patient_cases(spark, n, **overrides):
    """Build ``n`` cases for one patient. Overrides are SQL expressions over case index ``id``."""
    df = listing(spark, {}).withColumn("id", explode(sequence(lit(0), lit(n - 1))))
    column_exprs = {
        "row_order": "bigint(id)",
        "safetyreportid": "string(id)",
        **overrides,
    }
    return df.repartition(8).withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )


def test_running_operators_match_native_window_functions(spark):
    df = spark.range(-3000, 3000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) as key",
        "id * 211 as place",
        "nullif(id % 7, 3) * id as value",
    )
    window = Window.partitionBy("key").orderBy("place")
    window_args = (["key"], ["place"], groups.position_block("place"))
    value = coalesce("value", lit(0))
    comparisons = [
        (
            groups.with_row_number(df, *window_args, "result").drop("group_size"),
            row_number(),
        ),
        (groups.with_running_total(df, *window_args, value, "result"), F.sum(value)),
        (
            groups.with_running_max(df, *window_args, col("value"), "result"),
            F.max("value"),
        ),
    ]
    for result, native_expr in comparisons:
        assert to_multiset(result) == to_multiset(
            df.withColumn("result", native_expr.over(window))
        )


def test_tiled_join_matches_native_join_and_splits_skewed_key(spark):
    left = spark.range(9000).selectExpr("if(id < 8000, 0, id) as key", "id as a")
    right = spark.range(40).selectExpr(
        "if(id < 20, 0, 8960 + id * 2) as key", "id as b"
    )
    for how in ("inner", "left"):
        joined = groups.tiled_join(left, right, ["key"], "a", how)
        assert to_multiset(joined) == to_multiset(left.join(right, "key", how))
        assert largest_task_share(joined) < 0.4


def test_grid_join_matches_native_join_with_skew_on_either_side(spark):
    left = spark.range(1500).selectExpr(
        "if(id < 1200, id % 2, id % 9) as key", "id as a"
    )
    right = spark.range(600).selectExpr(
        "if(id < 560, id % 2 + 1, id % 11) as key", "id as b"
    )
    skewed_keys = groups.find_skewed_keys(
        right.groupBy("key").agg(count("*").alias("n")), ["key"]
    )
    tile_counts = groups.compute_tile_counts(left, ["key"])
    assert (values(tile_counts, "key"), values(skewed_keys, "key")) == ([0, 1], [1, 2])
    joined = groups.grid_join(left, right, ["key"], "a", tile_counts, skewed_keys)
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))


def test_skew_join_by_size_matches_native_join_and_salts_only_skewed_key(spark):
    facts = spark.range(9000).selectExpr("if(id < 3000, 0, id div 3) as key", "id as a")
    lookup = spark.range(0, 4000, 2).selectExpr("id as key", "-id as b")
    key_counts = facts.groupBy("key").agg(count("*").alias("n"))
    assert values(groups.find_skewed_keys(key_counts, ["key"])) == [(0, 6)]
    for how in ("inner", "left", "left_semi"):
        joined = groups.skew_join_by_size(
            facts, lookup, ["key"], key_counts, ["a"], how
        )
        assert to_multiset(joined) == to_multiset(facts.join(lookup, "key", how))


def test_skew_join_matches_native_join_and_balances_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    facts = session.range(9000).selectExpr(
        "if(id < 6000, 0, nullif(id, 8000)) as key", "id as a"
    )
    lookup = session.range(0, 9000, 2).selectExpr("id as key", "-id as b")
    for df in (facts, facts.filter("key > 0"), facts.limit(0)):
        joined = groups.skew_join(df, lookup, ["key"], ["a"], "left")
        assert to_multiset(joined) == to_multiset(df.join(lookup, "key", "left"))
    assert largest_task_share(facts.join(lookup, "key")) > 0.8
    assert largest_task_share(groups.skew_join(facts, lookup, ["key"], ["a"])) < 0.4


def test_connected_components_on_star_graph_with_mid_range_hub_id(spark):
    result = connected_components(spark.range(6000).selectExpr("id as a", "3000L as b"))
    assert values(result, "node", "root") == [(node, 0) for node in range(1, 6000)]


def test_connected_components_on_random_graph_and_long_chain(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += zip(chain, chain[1:])
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    result = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert values(result, "node", "root") == sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )


def test_clusters_many_near_duplicates_without_enumerating_pairs(spark):
    n = 60_000
    df = make_patient_cases(
        spark, n, **{TERMS: "concat('Ache,Rash,Itch,Only in ', id div 2)"}
    )
    clusters = duplicates.find_duplicate_clusters(df)
    assert values(clusters.groupBy("master_case", "cluster_size").count()) == [
        ("0", n, n)
    ]


def test_term_shared_by_all_cases_does_not_create_duplicate_pairs(spark):
    df = make_patient_cases(
        spark, 60_000, **{TERMS: "concat('Ache,Only in ', greatest(id, 1))"}
    )
    assert values(duplicates.find_duplicate_pairs(df)) == [(1, "0", "1", 0, 2, 2)]


def test_each_exact_duplicate_pair_is_returned_once(spark):
    n = groups.ROWS_PER_TILE + 50
    pairs = duplicates.find_duplicate_pairs(
        make_patient_cases(spark, n, **{TERMS: "'Ache,Rash,Itch'"})
    )
    assert values(pairs.groupBy("n_shared", "n_terms").count()) == [
        (3, 3, n * (n - 1) // 2)
    ]


def test_large_near_duplicate_groups_are_paired_across_all_tiles(spark):
    n = groups.ROWS_PER_TILE + 10
    df = make_patient_cases(
        spark, 2 * n, **{TERMS: f"if(id < {n}, 'Ache,Rash,Itch', 'Ache,Rash,Cough')"}
    )
    pairs = duplicates.find_duplicate_pairs(df)
    assert values(pairs.groupBy("n_shared", "n_terms").count()) == [
        (2, 4, n * n),
        (3, 3, n * (n - 1)),
    ]


@pytest.mark.parametrize("sides", ["ab", "ba"])
def test_pair_expansion_balances_partitions_when_one_case_matches_all_others(
    spark, sides
):
    members = spark.range(9000).selectExpr(
        "id as lead_id", "string(id) as safetyreportid"
    )
    hub_col, other_col = (f"lead_{side}" for side in sides)
    matches = spark.range(1, 9000).selectExpr(
        f"0L as {hub_col}", f"id as {other_col}", "1 as n_cases_a"
    )
    pairs = duplicates.expand_matches_to_case_pairs(
        matches, members, groups.compute_tile_counts(members, ["lead_id"])
    )
    id_pairs = values(pairs, *(f"id_{side}" for side in sides))
    assert id_pairs == sorted(("0", str(n)) for n in range(1, 9000))
    assert largest_task_share(pairs) < 0.4


def test_duplicate_pairs_treat_positive_and_negative_zero_ages_as_equal(spark):
    df = make_patient_cases(spark, 4, patient_patientonsetage="if(id < 2, '-0', '0')")
    assert duplicates.find_duplicate_pairs(df).count() == 6
