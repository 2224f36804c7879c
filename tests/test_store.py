"""Tests for the table store and scratch tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from caseloom.sources import scratch
from caseloom.sources.store import Store, Table
from tests.support import values

APPEND_TABLE = Table("log")
UPSERT_TABLE = Table("latest", key=("id",))
CHILD_TABLE = Table("details", owner=UPSERT_TABLE)


def test_append_upsert_and_child_tables_return_current_rows(spark, store):
    for run in range(4):
        df = spark.range(run, run + 2).selectExpr("id", f"{run} as run")
        with store.commit() as commit:
            commit.write_all(
                {APPEND_TABLE: df, UPSERT_TABLE: df, CHILD_TABLE: df.filter("run != 2")}
            )

    for reader in (store, Store(spark, store.location)):
        assert reader.read(APPEND_TABLE).count() == 8
        assert values(reader.read(UPSERT_TABLE)) == [
            (0, 0),
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 3),
        ]
        assert values(reader.read(CHILD_TABLE)) == [(0, 0), (1, 1), (3, 3), (4, 3)]
    assert values(store.read(UPSERT_TABLE, matching=spark.range(2, 3))) == [(2, 2)]


def test_aborted_commit_is_skipped_by_partition_pruning(spark, store, tmp_path):
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write_all({APPEND_TABLE: spark.range(3), UPSERT_TABLE: spark.range(3)})
        raise InterruptedError
    with store.commit() as commit:
        commit.write(APPEND_TABLE, spark.range(7, 8))
    assert values(Store(spark, store.location).read(APPEND_TABLE), "id") == [
        7
    ] and not store.has(UPSERT_TABLE)

    for file in (tmp_path / "store" / "log" / "commit_no=1").glob("*.parquet"):
        file.write_text("spoiled on purpose, so that reading it would fail")
    assert values(store.read(APPEND_TABLE), "id") == [7]


def test_changes_returns_latest_rows_written_after_first_successful_commit(
    spark, store
):
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write(UPSERT_TABLE, spark.range(9).selectExpr("id", "-1 as run"))
        raise InterruptedError
    changes_by_run = []
    for run, id_range in enumerate([(0, 5), (1, 3), (2, 4)]):
        with store.commit() as commit:
            commit.write(
                UPSERT_TABLE, spark.range(*id_range).selectExpr("id", f"{run} as run")
            )
        changes_by_run.append(values(store.changes(UPSERT_TABLE)))
    assert changes_by_run == [[], [(1, 1), (2, 1)], [(1, 1), (2, 2), (3, 2)]]


def test_commit_marker_size_is_constant(spark, store, tmp_path):
    for run in range(5):
        with store.commit() as commit:
            commit.write_all(
                {APPEND_TABLE: spark.range(1), Table(f"table_{run}"): spark.range(1)}
            )
    assert {
        file.stat().st_size for file in (tmp_path / "store" / "_commits").iterdir()
    } == {2}


def test_lookup_distributes_skewed_key_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = Store(session, str(tmp_path))
    with store.commit() as commit:
        commit.write(
            APPEND_TABLE, session.range(9000).selectExpr("greatest(id, 2999) as id")
        )

    result = store.read(
        APPEND_TABLE, matching=session.range(2).selectExpr("2999L as id")
    )
    partition_sizes = values(
        result.selectExpr("spark_partition_id() p").groupBy("p").count(), "count"
    )
    assert (
        result.columns == ["id"]
        and sum(partition_sizes) == 3000
        and max(partition_sizes) < 1500
    )


def test_reopened_store_finds_latest_commit(spark, store):
    for batch_id in range(37):
        with store.commit(batch_id):
            reopened = Store(spark, store.location)
            assert reopened.has_batch(batch_id - 1) and not reopened.has_batch(batch_id)


def test_uncommitted_writes_are_not_visible(spark, store):
    with pytest.raises(InterruptedError), store.commit() as commit:
        assert commit.write(
            APPEND_TABLE, spark.range(3)
        ).count() == 3 and not store.has(APPEND_TABLE)
        raise InterruptedError
    with pytest.raises(LookupError):
        store.read(APPEND_TABLE)


def test_concurrent_writer_that_commits_second_fails(spark, store):
    with pytest.raises(
        RuntimeError, match="another job"
    ), store.commit() as slow_commit:
        slow_commit.write(APPEND_TABLE, spark.range(1))
        with store.commit() as fast_commit:
            fast_commit.write(APPEND_TABLE, spark.range(5))
    assert store.read(APPEND_TABLE).count() == 5


def test_scratch_uses_shared_folder_and_cleanup_preserves_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_own_folders", {})
    monkeypatch.setattr(scratch, "_shared_folder", lambda session: str(tmp_path))
    (tmp_path / "someone else's").write_text("stays")
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)
    scratch.cleanup_scratch_folders()
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )
