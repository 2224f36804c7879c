"""The merge job: upsert follow-up deliveries into the stored case table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from caseloom.operators.admission import is_loaded
from caseloom.operators.cases import build_case_versions, merge_versions
from caseloom.operators.groups import first_row_per_group, salted_semi_join
from caseloom.plans.ingest import DELIVERY, take_in_deliveries
from caseloom.schema import CASE_KEY
from caseloom.sources.scratch import materialize
from caseloom.sources.store import Store, Table

CASES = Table("merged_cases", key=tuple(CASE_KEY))
MERGED_DELIVERIES = Table("merged_deliveries")

_DELIVERY_DEDUP_KEY = ["dataset_id", "sha256"]


def seed_case_table(listing: DataFrame, store: Store) -> None:
    """Initialize the stored case table from the loaded listing if the table does not exist."""
    if store.has(CASES):
        return
    lineage_cols = lit(None).cast("bigint").alias(DELIVERY), lit("unchanged").alias(
        "change_type"
    )
    with store.commit() as commit:
        commit.write(CASES, merge_versions(build_case_versions(listing, *lineage_cols)))


def merge_deliveries(
    deliveries: DataFrame, inbox: DataFrame | str, store: Store
) -> DataFrame:
    """Upsert the loadable deliveries and return the cases inserted or updated by any delivery.

    An existing case keeps its values; only its row count increases. Only changed cases are written,
    in the same commit as the log of merged files, so no content is merged into a dataset twice.

    The incoming case keys are materialized first, so that Spark can use their actual size to decide
    whether the case table needs a shuffle. The result is read from the partitions the merges wrote.
    """
    ingested = take_in_deliveries(
        store.unseen(deliveries, MERGED_DELIVERIES, [DELIVERY]), inbox
    )
    deduped_receipts = first_row_per_group(
        ingested.receipts.filter(is_loaded()), _DELIVERY_DEDUP_KEY, [DELIVERY]
    )
    new_files = store.unseen(deduped_receipts, MERGED_DELIVERIES, _DELIVERY_DEDUP_KEY)

    with store.commit() as commit:
        merged_deliveries = commit.write(
            MERGED_DELIVERIES, new_files.select(DELIVERY, *_DELIVERY_DEDUP_KEY)
        )
        rows = salted_semi_join(
            ingested.rows, merged_deliveries, [DELIVERY], salt_by="row_no"
        )
        rows = rows.withColumns({"row_order": col("row_no"), "change_type": lit("new")})
        versions = build_case_versions(rows, DELIVERY, "change_type")
        existing_first_order = struct(
            col("change_type") == "new", DELIVERY, "row_order"
        )
        existing_cases = store.read(
            CASES, matching=materialize(versions.select(*CASE_KEY).distinct())
        )
        upserted_cases = merge_versions(
            versions.unionByName(existing_cases), existing_first_order
        )
        change_type_map = {"new": "inserted", "unchanged": "updated"}
        commit.write(
            CASES, upserted_cases.replace(change_type_map, subset="change_type")
        )
    return store.changes(CASES)
