"""Test the table store: atomic transactions, date partitioning, upserts, and that data files are never deleted."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_as_dict, collect_sorted_rows
from viewlake.session import create_scratch_folder, temporary_settings, temporary_folder
from viewlake.sources.files import Location
from viewlake.sources.store import ConcurrentUpdateError
from viewlake.sources.upserts import KeyedTable, compact_partitions

TABLE = KeyedTable("t", "id string, occurred_date date, value int", "id")


def rows(spark, *records):
    """Build a DataFrame for `TABLE` from (id, days since epoch, value) tuples."""
    df = make_df(spark, "id string, day int, value int", list(records))
    return df.select("id", F.date_from_unix_date("day").alias("occurred_date"), "value")


@pytest.fixture
def filled(spark, store):
    with store.transaction() as txn:
        TABLE.declare(txn)
        txn.append(
            "t",
            rows(spark, ("a", 0, 1), ("undated", None, 0), ("b", 1, 2), ("c", 1, 3)),
        )
    return store


def values(store, partitions=None) -> dict:
    return collect_as_dict(TABLE.read(store.snapshot(), partitions), "id", "value")


def files(store) -> set[str]:
    return set(store.read("t").inputFiles())


def test_upsert_defers_rewrites_and_compaction_rewrites_only_partitions_with_stale_rows(
    spark, filled
):
    files_before = files(filled)
    expected = {"a": 1, "b": 20, "c": 3, "d": 4, "undated": 0}
    with filled.transaction() as txn:
        assert TABLE.revise(txn, rows(spark, ("b", -9, 20), ("d", None, 4))) == {
            -9,
            None,
        }
    assert (values(filled), files(filled)) == (expected, files_before)
    assert (values(filled, [1]), values(filled, [-9, None])) == (
        {"c": 3},
        {"b": 20, "d": 4, "undated": 0},
    )

    with filled.transaction() as txn:
        assert TABLE.fold(txn) == (1, 1)
    assert (
        values(filled) == collect_as_dict(filled.read("t"), "id", "value") == expected
    )
    assert [
        "occurred_date=1970-01-02" in file for file in files_before - files(filled)
    ] == [True]


def test_random_upserts_match_reference_dict(spark, filled):
    rng, expected = random.Random(1), values(filled)
    for step in range(10, 20):
        keys = rng.sample(["a", "b", "c", "d", "undated"], rng.randint(1, 2))
        with filled.transaction() as txn:
            TABLE.revise(
                txn,
                rows(
                    spark, *((key, rng.choice([0, 1, 2, None]), step) for key in keys)
                ),
            )
            if step % 4 == 0:
                TABLE.fold(txn)
                compact_partitions(txn, "t", min_folders=2)
        expected |= dict.fromkeys(keys, step)
        assert values(filled) == expected


def test_partitions_support_dates_outside_python_date_range(spark, filled):
    days = {-719_529, -719_163, 2_932_896, 2_932_897}
    with filled.transaction() as txn:
        assert (
            txn.append("t", rows(spark, *((str(day), day, day) for day in days)))
            == days
        )
    stored_df = (
        filled.snapshot().read("t", days).select(F.unix_date("occurred_date"), "value")
    )
    assert collect_sorted_rows(stored_df) == [(day, day) for day in sorted(days)]


def test_failed_transaction_leaves_tables_unchanged(spark, filled):
    snapshot_before = filled.snapshot()
    with pytest.raises(Exception, match="disk on fire"), filled.transaction() as txn:
        txn.drop("t")
        txn.overwrite(
            "other",
            spark.range(1).select(
                F.raise_error(F.lit("disk on fire")).cast("int").alias("x")
            ),
        )
    assert (filled.snapshot().version, list(filled.snapshot())) == (
        snapshot_before.version,
        list(snapshot_before),
    )
    assert values(filled) == {"a": 1, "b": 2, "c": 3, "undated": 0}


def test_second_concurrent_commit_is_rejected(filled):
    with pytest.raises(ConcurrentUpdateError), filled.transaction() as slow_txn:
        slow_txn.drop("t")
        with filled.transaction() as fast_txn:
            fast_txn.drop("t", [0])
    assert values(filled) == {"b": 2, "c": 3, "undated": 0}


def test_old_snapshot_stays_readable_and_unused_folders_are_not_deleted(spark, filled):
    old_snapshot = filled.snapshot()
    with filled.transaction() as txn:
        txn.drop("t", [0])
    assert [Path(folder).name for folder in filled.unused_folders()] == [
        "occurred_date=1970-01-01"
    ]
    with filled.transaction() as txn:
        txn.overwrite("t", rows(spark, ("z", 0, 26)))
    assert (values(filled), old_snapshot["t"].count()) == ({"z": 26}, 4)
    assert [Path(folder).is_dir() for folder in filled.unused_folders()] == [True]


def test_compaction_merges_fragmented_partition_files_and_preserves_rows(spark, filled):
    with filled.transaction() as txn:
        txn.append("t", rows(spark, ("d", 1, 4)))
    values_before = values(filled)
    files_before = files(filled)
    with filled.transaction() as txn:
        compact_partitions(txn, "t", min_folders=2)
    assert (len(files(filled)), len(files(filled) & files_before), values(filled)) == (
        3,
        2,
        values_before,
    )


def test_latest_version_lookup_skips_empty_folder_from_failed_commit(filled):
    Path(str(filled.root), "_versions/000000/001").mkdir()
    assert filled.snapshot().version == 1


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    assert folder.startswith(spark.conf.get("spark.checkpoint.dir", ""))
    assert folder != create_scratch_folder(spark, "test")


def test_temporary_folder_is_removed_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        spark.range(3).write.parquet(folder)
        assert spark.read.parquet(folder).count() == 3
    assert not Location(spark, folder).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )


def test_temporary_settings_are_restored_on_exit(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "viewlake.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("viewlake.test", None),
    ) == ("8", None)
