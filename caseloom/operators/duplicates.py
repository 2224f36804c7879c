"""Detect duplicate cases that probably describe the same event under different ids.

Two cases in a dataset match if they have the same sex, country and age, were received within a week
of each other, and their term sets have a Jaccard similarity of at least 0.5. For sets of size ``a``
and ``b``, that last condition is ``3 * shared >= a + b``.

The search is an exact similarity join with prefix filtering (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). Each case's terms are sorted by ascending frequency. If
two cases match, their first shared term is in both prefixes, and all other shared terms follow it.
Each prefix term therefore yields a *match key* (the ``lead`` column): the case's patient, day and
size, plus its terms from that position on. Only keys that start with the same term are compared.
Exact and near duplicates have equal keys, which are compared once however many cases share them.
``lead_id`` is a content hash, so it is assigned without a join and is the only join key needed to
map matches back to their cases.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    unix_date,
    xxhash64,
)

from caseloom.operators.cases import (
    get_first_row_per_case,
    filter_rows_with_case_id,
    collect_term_sets,
)
from caseloom.operators.components import connected_components
from caseloom.operators.groups import (
    find_skewed_keys,
    grid_join,
    skew_join,
    compute_tile_counts,
    tiled_join,
)
from caseloom.schema import CASE_ID, CASE_KEY
from caseloom.session import run_concurrently
from caseloom.sources.scratch import materialize

MAX_DAYS_APART = 7


def find_duplicate_pairs(
    listing: DataFrame, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Return all matching case pairs. Unlike clusters, pairs grow quadratically with group size."""
    leads = _build_match_keys(listing)
    matches, tile_counts = run_concurrently(
        listing.sparkSession,
        partial(_find_matching_keys, leads, max_days),
        partial(compute_tile_counts, leads, ["lead_id"]),
    )
    return (
        expand_matches_to_case_pairs(matches, leads, tile_counts)
        .groupBy(
            "dataset_id",
            least("id_a", "id_b").alias("case_a"),
            greatest("id_a", "id_b").alias("case_b"),
        )
        .agg(
            F.max("days_apart").alias("days_apart"),
            F.max("n_shared").alias("n_shared"),
            F.min("n_terms").alias("n_terms"),
        )
    )


def find_duplicate_clusters(
    listing: DataFrame, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Return each matched case with the earliest case and size of its connected component.

    When two keys match, all their cases match. One edge between the keys' first cases, plus one from
    each other case to its key's first case, therefore gives the same components as all pairs would.
    """
    leads = _build_match_keys(listing)
    matches = _find_matching_keys(leads, max_days)
    matched_keys = (
        matches.select(col("lead_a").alias("lead_id"), col("first_a").alias("first"))
        .union(matches.select("lead_b", "first_b"))
        .distinct()
    )
    edges = matches.select(col("first_a").alias("a"), col("first_b").alias("b")).union(
        skew_join(leads, matched_keys, ["lead_id"], ["row_order"]).select(
            "row_order", "first"
        )
    )
    non_root_nodes = connected_components(edges)
    clusters = non_root_nodes.groupBy("root").agg(
        (count("*") + 1).alias("cluster_size")
    )
    node_cases = leads.select(col("row_order").alias("node"), *CASE_KEY).distinct()
    masters = node_cases.select(
        col("node").alias("root"), col(CASE_ID).alias("master_case")
    )
    members = non_root_nodes.unionByName(
        clusters.select(col("root").alias("node"), "root")
    )
    return (
        skew_join(members, clusters.join(masters, "root"), ["root"], ["node"])
        .join(node_cases, "node")
        .select(*CASE_KEY, "master_case", "cluster_size")
    )


def expand_matches_to_case_pairs(
    matches: DataFrame, leads: DataFrame, tile_counts: DataFrame
) -> DataFrame:
    """Expand each key match to one row per case pair, as ``id_a`` and ``id_b``.

    A match key is split across tasks if it has many cases, according to ``tile_counts``, or appears
    in many matches.
    """

    def find_skewed_match_keys(side: str, n_rows: Column) -> DataFrame:
        by_key = matches.groupBy(col(f"lead_{side}").alias("lead_id"))
        return find_skewed_keys(by_key.agg(n_rows.alias("n")), ["lead_id"])

    skewed_by_side = run_concurrently(
        matches.sparkSession,
        partial(find_skewed_match_keys, "a", count("*")),
        partial(find_skewed_match_keys, "b", F.sum("n_cases_a")),
    )
    pairs = matches.drop("n_cases_a").withColumn(
        "are_copies", col("lead_a") == col("lead_b")
    )
    for side, skewed_keys in zip("ab", skewed_by_side):
        cases = leads.select("lead_id", col(CASE_ID).alias(f"id_{side}"))
        pairs = pairs.withColumnRenamed(f"lead_{side}", "lead_id")
        pairs = grid_join(
            cases, pairs, ["lead_id"], f"id_{side}", tile_counts, skewed_keys
        ).drop("lead_id")
    return pairs.filter(~col("are_copies") | (col("id_a") < col("id_b")))


def _build_match_keys(listing: DataFrame) -> DataFrame:
    """Return a row per case and ``lead`` (``struct<patient, day, size, terms>``) with ``lead_id``."""
    patient_cols = ["dataset_id", "sex", "country", "age_years"]
    cases = materialize(
        get_first_row_per_case(listing)
        .join(
            collect_term_sets(filter_rows_with_case_id(listing), CASE_KEY, lower=True),
            CASE_KEY,
        )
        .select(
            *patient_cols,
            CASE_ID,
            "row_order",
            unix_date("received_date").alias("day"),
            "terms",
        )
        .withColumn("size", size("terms"))
    ).dropna()

    # Drop terms that no similar patient has: they would sort first and can never be shared.
    # The counts only determine the sort order, so hash collisions cannot change the result.
    postings = cases.withColumn("term", explode("terms")).select(
        "row_order", "term", xxhash64(*patient_cols, "term").alias("key")
    )
    term_counts = materialize(
        postings.groupBy("key").agg(count("*").alias("n")).filter("n > 1")
    )
    skewed_keys = find_skewed_keys(term_counts, ["key"])
    with_counts = skew_join(
        postings, term_counts, ["key"], ["row_order"], crowded=skewed_keys
    )
    terms_by_frequency = sort_array(collect_list(struct("n", "term")))["term"]
    candidate_terms = with_counts.groupBy("row_order").agg(
        terms_by_frequency.alias("ordered")
    )

    suffix = F.slice("ordered", col("index") + 1, size("ordered")).alias("terms")
    match_key = struct(struct(*patient_cols).alias("patient"), "day", "size", suffix)
    return materialize(
        candidate_terms.join(cases, "row_order")
        .select("*", posexplode("ordered").alias("index", "term"))
        .filter(2 * (size("ordered") - col("index")) >= col("size"))
        .select(*CASE_KEY, "row_order", match_key.alias("lead"))
        .withColumn(
            "lead_id",
            _hash_match_key(col("lead.patient"), col("lead").dropFields("patient")),
        )
    )


def _hash_match_key(patient: Column, other_fields: Column) -> Column:
    """Return 128 bits of a match key's SHA-256. Adding zero normalizes an age of -0.0 to 0.0."""
    normalized = patient.withField("age_years", patient["age_years"] + 0.0)
    content = to_json(struct(normalized.alias("patient"), other_fields.alias("rest")))
    return unhex(substring(sha2(content, 256), 1, 32))


def _find_matching_keys(leads: DataFrame, max_days: int) -> DataFrame:
    """Return matching key ids ``lead_a`` and ``lead_b`` with similarity metrics and first cases."""
    distinct_keys = materialize(
        leads.groupBy("lead").agg(
            F.min("row_order").alias("first"), count("*").alias("n_cases")
        )
    )

    def build_join_side(df: DataFrame, side: str, week: Column) -> DataFrame:
        return df.select(
            "lead.patient",
            col("lead.terms")[0].alias("term"),
            week.alias("week"),
            col("lead").dropFields("patient").alias(side),
            col("first").alias(f"first_{side}"),
            col("n_cases").alias(f"n_cases_{side}"),
        )

    def week_bucket(offset_days: int) -> Column:
        return floor((col("lead.day") + offset_days) / (max_days + 1))

    # The smaller case in a match shares at least two thirds of its terms, so its prefix is shorter.
    in_short_prefix = 3 * size("lead.terms") >= 2 * col("lead.size")
    smaller = build_join_side(
        distinct_keys.filter(in_short_prefix), "a", week_bucket(0)
    )
    larger = build_join_side(
        distinct_keys,
        "b",
        explode(sequence(week_bucket(-max_days), week_bucket(max_days))),
    )
    total_size = col("a.size") + col("b.size")
    days_apart = F.abs(col("a.day") - col("b.day"))
    is_ordered = array("a.size", "first_a") < array("b.size", "first_b")
    is_self_match = (col("first_a") == col("first_b")) & (col("n_cases_a") > 1)
    return materialize(
        tiled_join(smaller, larger, ["patient", "term", "week"], tile_by="first_a")
        .filter((is_ordered | is_self_match) & (days_apart <= max_days))
        .filter(3 * least(size("a.terms"), size("b.terms")) >= total_size)
        .withColumn("n_shared", size(array_intersect("a.terms", "b.terms")))
        .filter(3 * col("n_shared") >= total_size)
        .select(
            "patient.dataset_id",
            *(
                _hash_match_key(col("patient"), col(side)).alias(f"lead_{side}")
                for side in "ab"
            ),
            "first_a",
            "first_b",
            "n_cases_a",
            "n_shared",
            days_apart.alias("days_apart"),
            (total_size - col("n_shared")).alias("n_terms"),
        )
    )
