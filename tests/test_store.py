"""Tests for the transactional table store and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline.storage import files
from shelfline.storage.keyed import KeyedTable
from shelfline.storage.scratch import (
    cleaned_up,
    materialize,
    new_folder,
    get_checkpoint_folder,
)
from shelfline.storage.store import Store
from tests.support.tables import (
    get_file_mtimes,
    read_raw_parquet_rows,
    get_query_plan,
    collect_tuples,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store [1]"))


def test_tables_and_progress_commit_atomically(spark, store):
    with store.transaction() as transaction:
        transaction.append("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.append("a", spark.range(5))
        transaction.append("b", spark.range(5))
        transaction.progress["done"] = True
        raise KeyboardInterrupt
    snapshot = store.snapshot()
    assert (
        list(snapshot.tables),
        snapshot.progress,
        collect_tuples(snapshot.read("a")),
    ) == (["a"], {}, [(0,)])


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as outer_transaction:
        outer_transaction.replace("a", spark.range(9))
        with store.transaction() as inner_transaction:
            inner_transaction.replace("a", spark.range(1))
    assert store.read("a").count() == 1


def test_schema_evolution_requires_add_columns(spark, store):
    extra_column_df = spark.createDataFrame([("x", 2)], "note string, id bigint")
    with store.transaction() as transaction:
        transaction.append("a", spark.range(1))
        with pytest.raises(ValueError, match="note"):
            transaction.append("a", extra_column_df)
        transaction.append("a", extra_column_df, add_columns=True)
    assert collect_tuples(store.read("a").orderBy("id")) == [(0, None), (2, "x")]


def test_replace_partitions_overwrites_only_listed_partitions(spark, store):
    def make_df(*rows):
        return spark.createDataFrame(rows, "part string, n int")

    with store.transaction() as transaction:
        transaction.append("a", make_df(("007", 1), ("x=/*", 2), ("y", 3)), "part")
    with store.transaction() as transaction:
        transaction.replace_partitions("a", make_df(("y", 4)), "part", ["x=/*", "y"])
    assert sorted(collect_tuples(store.read("a"))) == [("007", 1), ("y", 4)]
    assert collect_tuples(store.read("a", ["y"])) == [("y", 4)]
    assert sorted(row["n"] for row in read_raw_parquet_rows(store.root, "a")) == [1, 4]
    assert sorted(
        row["n"] for row in read_raw_parquet_rows(store.root, "_retired/a")
    ) == [2, 3]


def test_commit_interrupted_during_file_moves_completes_on_next_access(
    spark, store, monkeypatch
):
    store.replace("a", spark.range(5))
    original_move = files.move

    def move_then_interrupt(*args):
        original_move(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", move_then_interrupt)
        store.replace("a", spark.range(2))
    assert read_raw_parquet_rows(store.root, "a") == []
    assert store.read("a").count() == len(read_raw_parquet_rows(store.root, "a")) == 2


def test_failed_move_keeps_previous_version_for_raw_parquet_readers(
    spark, store, monkeypatch
):
    store.replace("a", spark.range(5))
    original_move = files.move

    def fail_staged_move(session, source, target):
        if "_staged" in source:
            raise OSError("planned")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned"):
        patch.setattr(files, "move", fail_staged_move)
        store.replace("a", spark.range(2))
    assert len(read_raw_parquet_rows(store.root, "a")) == 5
    assert store.read("a").count() == len(read_raw_parquet_rows(store.root, "a")) == 2


def test_compaction_leaves_one_folder_per_partition(spark, store):
    for _ in range(3):
        with store.transaction() as transaction:
            transaction.append(
                "a", spark.range(2).withColumn("part", col("id")), "part"
            )
    store.compact("a")
    assert len(store.snapshot().tables["a"].folders) == 2
    assert collect_tuples(store.read("a", [1])) == [(1, 1)] * 3


def test_merge_rewrites_only_affected_buckets_and_keeps_one_row_per_key(
    spark, store, settings
):
    totals = KeyedTable(
        "totals",
        lambda n_buckets: col("id") % n_buckets,
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        is_deleted=lambda df: df["n"] < 0,
    )

    def merge_and_read(batch_df, n):
        with store.transaction() as transaction:
            totals.merge(transaction, batch_df.withColumn("n", lit(n).cast("bigint")))
        return sorted(
            (row["id"], row["n"]) for row in read_raw_parquet_rows(store.root, "totals")
        )

    initial_rows = merge_and_read(spark.range(1_000), 1)
    mtimes_before = get_file_mtimes(Path(store.root, "totals"))
    settings({"spark.sql.shuffle.partitions": 3})
    assert merge_and_read(spark.range(6, 7), -5) == initial_rows[:6] + initial_rows[7:]
    assert merge_and_read(spark.range(6, 7), 9) == [
        *initial_rows[:6],
        (6, 5),
        *initial_rows[7:],
    ]
    changed_files = (
        get_file_mtimes(Path(store.root, "totals")).items() ^ mtimes_before.items()
    )
    assert {path.parent.parent.name for path, _ in changed_files} == {"bucket=2"}
    assert "Aggregate" not in get_query_plan(totals.read(store.snapshot()))


def test_cleanup_removes_only_temp_folders_created_in_context(spark):
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    assert str(checkpoint_dir) == spark.conf.get("spark.checkpoint.dir")
    existing_df = materialize(spark.range(3))
    with cleaned_up(spark):
        output_df = materialize(spark.range(2), new_folder(spark, "output"))
        expected_mtimes = get_file_mtimes(checkpoint_dir)
        materialize(spark.range(1))
        assert get_file_mtimes(checkpoint_dir) != expected_mtimes
    assert get_file_mtimes(checkpoint_dir) == expected_mtimes
    assert (existing_df.count(), output_df.count()) == (3, 2)
