"""Exact frequent itemset mining over reactions reported in the same case."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    sort_array,
    try_divide,
)

from caseloom.operators.cases import filter_rows_with_case_id, collect_term_sets
from caseloom.schema import CASE_KEY
from caseloom.sources.scratch import materialize


def find_frequent_reaction_sets(
    listing: DataFrame,
    max_size: int = 4,
    min_cases: int = 10,
    support_denominator: int = 1000,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` terms.

    An itemset is frequent if it occurs in at least ``min_cases`` cases and has a support of at
    least ``1 / support_denominator``.

    Itemsets grow by one term per pass, as in Apriori. A case generates a candidate only if it
    contains two frequent itemsets that differ in just their last term, which avoids enumerating
    rare combinations. MLlib's FP-growth is unsuitable here because it has no limit on itemset size
    and mines each term in a single task.
    """
    transaction_id = F.min("row_order").alias("holder")
    cases = materialize(
        collect_term_sets(
            filter_rows_with_case_id(listing), CASE_KEY, transaction_id
        ).drop(*CASE_KEY)
    )
    n_cases = cases.count()
    threshold = max(min_cases, -(-n_cases // support_denominator))

    # An itemset is encoded as a prefix of sorted, comma-terminated terms (``stem``) plus ``last``.
    candidates = cases.selectExpr(
        "holder", "1 as n_cases", "'' as stem", "explode(terms) as last"
    )
    levels = []
    for size in range(1, max_size + 1):
        counts = candidates.groupBy("stem", "last").agg(
            F.sum("n_cases").alias("n_cases")
        )
        frequent = materialize(counts.filter(col("n_cases") >= threshold))
        levels.append(frequent.withColumn("set_size", lit(size)))
        if size < max_size:
            candidates = _generate_candidates(
                candidates.join(frequent, ["stem", "last"], "left_semi")
            )

    return (
        reduce(DataFrame.unionByName, levels)
        .filter("set_size > 1")
        .select(
            concat("stem", "last").alias("terms"),
            "set_size",
            "n_cases",
            try_divide("n_cases", lit(n_cases)).alias("support"),
        )
    )


def _generate_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Generate candidates of size k + 1 from each transaction's frequent itemsets of size k.

    Transactions (identified by ``holder``) that would generate the same candidates are merged
    first, so duplicates cost no more than a single case.
    """
    per_transaction = (
        frequent_itemsets.groupBy("holder", "n_cases", "stem")
        .agg(sort_array(collect_list("last")).alias("endings"))
        .filter(F.size("endings") > 1)
    )
    merged = per_transaction.groupBy("stem", "endings").agg(
        F.min("holder").alias("holder"), F.sum("n_cases").alias("n_cases")
    )
    remaining_terms = F.slice("endings", col("index") + 2, F.size("endings"))
    return (
        materialize(merged)
        .select("*", posexplode("endings").alias("index", "ending"))
        .select(
            "holder",
            "n_cases",
            concat("stem", "ending", lit(",")).alias("stem"),
            explode(remaining_terms).alias("last"),
        )
    )
