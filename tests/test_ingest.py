"""Tests for publishing, bronze ingestion and restart recovery. Malformed lines and messages are synthetic."""

from __future__ import annotations

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    bronze_rows,
    make_df,
    make_bronze_row,
    collect_as_dict,
    collect_sorted_rows,
    write_files,
)
from tests.comparison import assert_same_table, connect_duckdb
from viewlake.events import BROWSE, KINDS, SEARCH
from viewlake.plans.ingest import audits, landing, queries, sql
from viewlake.plans.ingest.publish import publish_folders
from viewlake.session import temporary_settings
from viewlake.sources.broker import (
    MESSAGE_SCHEMA,
    FolderBroker,
    from_kafka_records,
    to_kafka_records,
)
from viewlake.sources.files import Location
from viewlake.sources.folders import read_lines, write_lines
from viewlake.streaming.folder_watcher import landed_files, start_folder_watcher
from viewlake.streaming.loader import Loader

LINES_SCHEMA = "file_path string, line_no bigint, line string"


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"), segment_rows=5)


def messages(spark, src_offsets, topic=SEARCH.topic, value=b"{}"):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [(topic, 0, offset, None, value, NOON) for offset in src_offsets],
    ).coalesce(1)


def sent(broker, column="msg_value") -> list:
    return [
        value and value.decode()
        for _, value in collect_sorted_rows(broker.read(), "src_offset", column)
    ]


def offsets(bronze) -> list[int]:
    return [offset for (offset,) in collect_sorted_rows(bronze.read(), "src_offset")]


@pytest.mark.parametrize(
    ("field", "keys"),
    [("session_id", [" s ", None]), ("user_id", ["7", None]), ("none", [None, None])],
)
def test_publish_skips_invalid_input_and_sets_message_keys(
    spark, tmp_path, broker, field, keys
):
    event = '{"session_id": " s ", "user_id": 7}'
    files = {
        f"d/02/{SEARCH.file_name}": [f"\t{event}\r", "", "{cut", "5"],
        f"d/02/{SEARCH.file_name}.tmp": ["1"],
    }
    assert (
        publish_folders(spark, write_files(tmp_path / "in put", files), broker, field)
        == 2
    )
    assert (sent(broker), sent(broker, "msg_key")) == ([event, "5"], keys)


def test_publish_rerun_sends_only_new_files(spark, tmp_path, broker):
    root = write_files(tmp_path / "in", {f"02/{SEARCH.file_name}": ["1", "1"]})
    assert [publish_folders(spark, root, broker) for _ in range(2)] == [2, 0]
    write_files(tmp_path / "in", {f"01/{SEARCH.file_name}": ["2"]})
    assert publish_folders(spark, root, broker) == 1
    assert collect_as_dict(broker.read(), "src_offset", "msg_value") == {
        0: b"1",
        1: b"1",
        2: b"2",
    }


def test_publish_preserves_line_order_across_chunks_and_file_splits(spark, tmp_path):
    lines = [
        (f"{folder}/{SEARCH.file_name}", n + 1, f'"{folder}{n}"')
        for folder in "ab"
        for n in range(700)
    ]
    assert (
        write_lines(
            make_df(spark, LINES_SCHEMA, lines[::-1]),
            str(tmp_path / "in"),
            lines_per_piece=300,
        )
        == 1400
    )
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        publish_folders(spark, str(tmp_path / "in"), broker)
    expected = [
        (offset, path, line.encode()) for offset, (path, _, line) in enumerate(lines)
    ]
    assert (
        collect_sorted_rows(broker.read(), "src_offset", "file_path", "msg_value")
        == expected
    )


def test_archived_paths_stay_under_root_and_round_trip(spark, tmp_path):
    folders = [
        "..",
        "/absolute",
        "_hidden/.too",
        "02:00",
        "a b+c%20",
        "~~x",
        "[ü]*",
        "day=1",
    ]
    lines = [
        (f"{folder}/{SEARCH.file_name}", line_no, "1")
        for folder in folders
        for line_no in (0, 2**62)
    ]
    write_lines(make_df(spark, LINES_SCHEMA, lines), str(tmp_path / "in"))
    assert [entry.name for entry in tmp_path.iterdir()] == ["in"]
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path / "in")), "file_path"
    ) == sorted(line[:1] for line in lines)


def test_line_with_leading_bom_is_malformed_at_any_line_number(spark, tmp_path):
    lines = [(SEARCH.file_name, line_no, "\ufeff{}") for line_no in (1, 2)]
    write_lines(make_df(spark, LINES_SCHEMA, lines), str(tmp_path / "in"))
    assert (
        collect_sorted_rows(read_lines(spark, str(tmp_path / "in")), "text", "defect")
        == [("\ufeff{}", "malformed")] * 2
    )


def test_publish_respects_rate_limit(spark, tmp_path, broker):
    root = write_files(tmp_path / "in", {SEARCH.file_name: [str(n) for n in range(60)]})
    start_time = time.monotonic()
    publish_folders(spark, root, broker, max_per_second=12)
    assert time.monotonic() - start_time >= 5
    assert sent(broker) == [str(n) for n in range(60)]


def test_kafka_records_preserve_per_key_order(spark):
    schema = "src_topic string, send_order bigint, msg_key string, msg_value string"
    rows = [(SEARCH.topic, n, f"k{n % 3}", f"{n:02d}") for n in reversed(range(30))]
    records = to_kafka_records(make_df(spark, schema, rows))
    assert records.columns == ["topic", "key", "value"]
    assert [row.value for row in records.collect() if row.key == "k1"] == [
        f"{n:02d}" for n in range(1, 30, 3)
    ]


def test_kafka_source_rows_map_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    schema += ", timestampType int"
    records = from_kafka_records(
        make_df(spark, schema, [(None, b"{}", SEARCH.topic, 0, 4, NOON, 0)])
    )
    assert (records.dtypes, collect_sorted_rows(records)) == (
        messages(spark, [4]).dtypes,
        collect_sorted_rows(messages(spark, [4])),
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_loader_ingests_exactly_the_valid_messages(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    actual = queries.bronze_land_stream(spark, data_dir).toArrow()
    assert actual["ingested_at"].null_count == 0
    assert_same_table(
        actual.drop_columns("ingested_at"),
        connect_duckdb(data_dir).sql(sql.LANDABLE_MESSAGES).to_arrow_table(),
    )


def test_loader_respects_batch_size_and_resumes_from_checkpoint(spark, broker, bronze):
    broker.restore(messages(spark, range(25)))
    progress = Loader(broker, bronze, batch_rows=10).drain()
    assert (progress.rows, progress.rows_per_second > 0) == (25, True)
    assert collect_sorted_rows(
        bronze.read().groupBy("ingested_at").count(), "count"
    ) == [(5,), (10,), (10,)]

    broker.restore(messages(spark, [25]))
    assert Loader(broker, bronze).drain().rows == 1
    assert offsets(bronze) == list(range(26))


def test_large_backlog_uses_default_batch_size(spark, tmp_path):
    backlog = messages(spark, [0]).withColumn(
        "src_offset", F.explode(F.sequence(F.col("src_offset"), F.lit(49_999)))
    )
    backlog.write.parquet(str(tmp_path / "topic_messages.parquet"))
    batches = (
        queries.bronze_land_stream(spark, str(tmp_path), interval=None)
        .groupBy("ingested_at")
        .count()
    )
    batch_sizes = [size for (size,) in collect_sorted_rows(batches, "count")]
    assert (sum(batch_sizes), max(batch_sizes)) == (50_000, 10_000)


def test_backlog_batches_do_not_wait_for_trigger_interval(spark, broker, bronze):
    broker.restore(messages(spark, range(25)))
    query = Loader(broker, bronze, batch_rows=10).start(interval=timedelta(days=1))
    try:
        assert query.isActive
        assert collect_sorted_rows(
            bronze.read().groupBy("ingested_at").count(), "count"
        ) == [(5,), (10,), (10,)]
    finally:
        query.stop()


def test_loader_ingests_restored_segment_with_old_mtime(spark, broker, bronze):
    broker.restore(messages(spark, [0]))
    Loader(broker, bronze).drain()
    existing_files = set(Path(str(broker.folder)).rglob("*.parquet"))
    broker.restore(messages(spark, [1]))
    for file in set(Path(str(broker.folder)).rglob("*.parquet")) - existing_files:
        os.utime(file, (time.time() - 400 * 86_400,) * 2)
    Loader(broker, bronze).drain()
    assert offsets(bronze) == [0, 1]


@pytest.mark.parametrize("filled_by", ["publishing", "restoring"])
def test_small_batches_ingest_topic_in_offset_order(
    spark, tmp_path, broker, bronze, filled_by
):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        if filled_by == "publishing":
            files = {f"{hour:02d}/{SEARCH.file_name}": ["{}"] * 3 for hour in range(10)}
            publish_folders(spark, write_files(tmp_path / "in", files), broker)
        else:
            broker.restore(messages(spark, reversed(range(30))))
    Loader(broker, bronze, batch_rows=10).drain()
    load_times = [
        ingested_at
        for _, ingested_at in collect_sorted_rows(
            bronze.read(), "src_offset", "ingested_at"
        )
    ]
    assert (len(load_times), load_times) == (30, sorted(load_times))
    assert len(set(load_times)) >= 3


def test_loader_stop_flushes_pending_messages(spark, broker, bronze):
    loader = Loader(broker, bronze)
    query = loader.start(interval=timedelta(days=1))
    broker.restore(messages(spark, range(3)))
    loader.stop()
    assert (query.isActive, offsets(bronze)) == (False, [0, 1, 2])


def test_loader_recovers_from_partial_write_without_duplicates(
    spark, broker, bronze, monkeypatch
):
    broker.restore(messages(spark, [0], BROWSE.topic).union(messages(spark, [1])))
    original_move_to = Location.move_to

    def fail_on_search_table(source, target):
        if SEARCH.bronze_table in str(target):
            raise OSError("storage went away")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(Location, "move_to", fail_on_search_table)
        Loader(broker, bronze).drain()
    assert offsets(bronze) == [0]
    Loader(broker, bronze).drain()
    assert offsets(bronze) == [0, 1]
    assert len(set(collect_sorted_rows(bronze.read(), "ingested_at"))) == 1


def test_empty_first_truncates_and_reloads_from_earliest_offset(spark, broker, bronze):
    broker.restore(messages(spark, [0]))
    Loader(broker, bronze).drain()
    bronze.append(bronze_rows(spark, make_bronze_row(SEARCH, 99)))
    Loader(broker, bronze, empty_first=True).drain()
    assert offsets(bronze) == [0]
    assert all((bronze.folder / kind.bronze_table).exists() for kind in KINDS)


def test_resume_load_backfills_missing_offsets_idempotently(spark, bronze):
    bronze.append(
        bronze_rows(spark, make_bronze_row(SEARCH, 2), make_bronze_row(SEARCH, 2))
    )
    assert [
        landing.resume_load(messages(spark, range(4)), bronze) for _ in range(2)
    ] == [3, 0]
    assert offsets(bronze) == [0, 1, 2, 2, 3]


def test_quarantine_preserves_raw_bytes_and_is_idempotent(spark, store):
    for _ in range(2):
        landing.quarantine_rejects(
            messages(spark, [0], value=b"\xff{").union(messages(spark, [1])), store
        )
    rejected = store.read(landing.REJECTED_TABLE)
    assert collect_sorted_rows(rejected, "src_offset", "msg_value", "reason") == [
        (0, b"\xff{", "malformed")
    ]


def test_folder_watcher_ingests_each_file_once(tmp_path, bronze):
    first_path = f"01/{SEARCH.file_name}"
    second_path = f"02/{SEARCH.file_name}"
    for files in ({first_path: ["1", " ", "{", "1"]}, {second_path: ["2"]}, {}):
        start_folder_watcher(
            write_files(tmp_path / "in", files), bronze, interval=None
        ).awaitTermination()
    assert collect_as_dict(bronze.read(SEARCH), "src_offset", "data") == {
        0: "1",
        1: "1",
        2: "2",
    }
    assert collect_sorted_rows(landed_files(bronze).drop("src_topic")) == [
        (first_path, 4, 1, 2, 1),
        (second_path, 1, 0, 1, 0),
    ]


def test_profile_field_types_reports_raw_json_types(spark):
    payload = (
        '{"a": 1, "a": "1", "A": 1e999, "b": null, "c": {"d": 1}, "e": [], "": false}'
    )
    bronze_df = bronze_rows(
        spark, *((text, NOON, "any", 0, 0) for text in (payload, '[{"x": 1}]', "null"))
    )
    expected = {
        "a": "string",
        "A": "number",
        "b": "null",
        "c": "object",
        "e": "array",
        "": "boolean",
    }
    assert (
        collect_as_dict(audits.profile_field_types(bronze_df), "field", "json_type")
        == expected
    )
