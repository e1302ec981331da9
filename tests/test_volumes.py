"""Test shuffle and broadcast sizes in the silver jobs. Long synthetic strings make rows far larger than IDs and hashes."""

from __future__ import annotations

import re

import pytest

from tests.builders import (
    NOON,
    at,
    bronze_rows,
    make_df,
    make_event_tables,
    make_bronze_row,
    collect_as_dict,
    collect_sorted_rows,
)
from viewlake.events import ENGAGEMENT, SEARCH
from viewlake.operators import sieve
from viewlake.plans.silver import intake
from viewlake.plans.silver.backfill import backfill
from viewlake.plans.silver.merge import merge_batch, refresh_attribution, settle
from viewlake.plans.silver.recovery import recover_late_rows, build_recovery_report
from viewlake.plans.silver.tables import (
    SilverSnapshot,
    create_missing_tables,
    import_history,
    typed_table,
    with_change_type,
)
from viewlake.session import temporary_settings
from viewlake.sources import upserts
from viewlake.sources.broker import MESSAGE_SCHEMA, FolderBroker

STORED, ARRIVING = 2000, 500
LONG_TEXT = "x" * 1000
UNITS = {"B": 1, "KiB": 2**10, "MiB": 2**20}


class ExchangeMetrics:
    """Track the largest shuffle (bytes) and broadcast (rows) in the final plans of the recorded DataFrames."""

    def __init__(self, capsys):
        self.capsys = capsys
        self.largest = {"Shuffle": 0, "Broadcast": 0}

    def note(self, df) -> None:
        df.collect()
        df.explain("formatted")
        pattern = r"(Shuffle|Broadcast)QueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([^)]+)"
        for exchange_type, size, unit, row_count in re.findall(
            pattern, self.capsys.readouterr().out
        ):
            volume = (
                float(size) * UNITS[unit]
                if exchange_type == "Shuffle"
                else float(row_count)
            )
            self.largest[exchange_type] = max(self.largest[exchange_type], volume)


@pytest.fixture
def watch(spark, capsys, monkeypatch):
    """Return a function that starts recording `ExchangeMetrics` for every DataFrame written or checkpointed."""

    def start_recording() -> ExchangeMetrics:
        metrics = ExchangeMetrics(capsys)
        df_class = type(spark.range(0))
        original_write = df_class.write.fget
        original_checkpoint = df_class.checkpoint
        monkeypatch.setattr(
            df_class,
            "write",
            property(lambda df: metrics.note(df) or original_write(df)),
        )
        monkeypatch.setattr(
            df_class,
            "checkpoint",
            lambda df: metrics.note(df) or original_checkpoint(df),
        )
        return metrics

    return start_recording


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def given(spark, store):
    """Seed the store with search events that have long query strings, and return those events."""
    tables = make_event_tables(spark, {SEARCH: [{"query": LONG_TEXT}] * STORED})
    import_history(tables, store, [SEARCH])
    with store.transaction() as txn:
        create_missing_tables(txn)
    return tables[SEARCH.table]


def merge(spark, store, *rows, kinds=(SEARCH,)):
    with store.transaction() as txn:
        merge_batch(txn, bronze_rows(spark, *rows), kinds)


def searches(store) -> dict:
    return collect_as_dict(
        SilverSnapshot(store.snapshot())[SEARCH.table], "event_id", "query"
    )


def make_incoming_rows() -> list[tuple]:
    new_rows = [
        make_bronze_row(SEARCH, n, event_id=f"new{n}", query=LONG_TEXT)
        for n in range(ARRIVING)
    ]
    return [*new_rows, make_bronze_row(SEARCH, ARRIVING, event_id="e0", query="fixed")]


def expected_after_merge() -> dict:
    return (
        {f"e{n}": LONG_TEXT for n in range(STORED)}
        | {f"new{n}": LONG_TEXT for n in range(ARRIVING)}
        | {"e0": "fixed"}
    )


def test_merge_and_refresh_broadcast_only_corrected_event_ids(
    spark, store, given, watch
):
    visits = [{"event_id": f"v{n}", "user_id": f"u{n}"} for n in range(ARRIVING)]
    plays = [
        make_bronze_row(ENGAGEMENT, n, content_id="c", **visit)
        for n, visit in enumerate(visits)
    ]
    clicks = [
        make_bronze_row(SEARCH, n, clicked_content_id="c", **visit)
        for n, visit in enumerate(visits)
    ]
    metrics = watch()
    merge(spark, store, *plays, *clicks[100:], kinds=(SEARCH, ENGAGEMENT))
    merge(spark, store, *clicks[:100], make_bronze_row(SEARCH, ARRIVING, event_id="e0"))
    assert refresh_attribution(store, NOON) == 100
    assert metrics.largest["Broadcast"] == 1


@pytest.mark.parametrize("limit", [0, sieve.SIEVE_ROWS])
def test_read_returns_same_rows_above_and_below_correction_threshold(
    spark, store, given, monkeypatch, limit
):
    monkeypatch.setattr(sieve, "SIEVE_ROWS", limit)
    merge(
        spark,
        store,
        make_bronze_row(SEARCH, 0, at(-1), event_id="new0", query="outdated"),
    )
    merge(spark, store, *make_incoming_rows())
    assert searches(store) == expected_after_merge()
    with store.transaction() as txn:
        assert typed_table(SEARCH).fold(txn) == (1, ARRIVING)
    assert searches(store) == expected_after_merge()


def test_recovery_does_not_shuffle_unaffected_stored_rows(
    spark, store, given, watch, as_if_large
):
    merge(
        spark,
        store,
        *make_incoming_rows(),
        make_bronze_row(SEARCH, ARRIVING + 1, at(days=1), event_id="e1", query="late"),
    )
    metrics = watch()
    recover_late_rows(store)
    report_df = build_recovery_report(SilverSnapshot(store.snapshot()))
    metrics.note(report_df)
    assert 0 < metrics.largest["Shuffle"] <= 32 * (STORED + ARRIVING)
    assert collect_as_dict(report_df, "event_id", "outcome") == {"e1": "updated"}
    assert searches(store) == expected_after_merge() | {"e1": "late"}


def test_compaction_shuffles_only_hashes_and_corrections(
    spark, store, given, watch, as_if_large
):
    merge(spark, store, *make_incoming_rows())
    metrics = watch()
    with store.transaction() as txn:
        settle(txn)
    assert 0 < metrics.largest["Shuffle"] <= 32 * (STORED + ARRIVING)
    assert searches(store) == expected_after_merge()


def test_repeated_compaction_keeps_file_count_bounded(spark, store, given, monkeypatch):
    monkeypatch.setattr(upserts, "FILES_PER_DAY", 1)
    for offset in range(2):
        merge(
            spark,
            store,
            make_bronze_row(SEARCH, offset, at(offset), event_id=f"e{offset}"),
        )
        with store.transaction() as txn:
            settle(txn)
        assert len(store.read(SEARCH.table).inputFiles()) <= 2


def test_backfill_shuffles_batch_but_not_stored_rows(
    spark, store, bronze, given, watch, as_if_large
):
    bronze.append(bronze_rows(spark, *make_incoming_rows()))
    metrics = watch()
    for _ in range(2):
        with store.transaction() as txn:
            backfill(txn, bronze, [SEARCH])
        assert searches(store) == expected_after_merge()
    assert 0 < metrics.largest["Shuffle"] <= 2 * len(LONG_TEXT) * ARRIVING


def test_get_message_outcomes_parses_only_bronze_rows_in_log_offset_range(
    spark, store, bronze, tmp_path, monkeypatch
):
    rows = [make_bronze_row(SEARCH, n, event_id=f"e{n}") for n in range(10)]
    bronze.append(
        bronze_rows(
            spark, *rows, make_bronze_row(SEARCH, 5, partition=1, event_id="e4")
        )
    )
    paths = str(tmp_path / "log"), str(bronze.folder), str(store.root)
    messages = [(SEARCH.topic, 0, n, None, rows[n][0].encode(), NOON) for n in (4, 5)]
    FolderBroker(spark, paths[0]).restore(make_df(spark, MESSAGE_SCHEMA, messages))
    intake.run_intake(spark, *paths)

    parse_inputs, original_parse = [], intake.parse
    monkeypatch.setattr(
        intake,
        "parse",
        lambda df, **options: parse_inputs.append(df) or original_parse(df, **options),
    )
    assert collect_as_dict(
        intake.get_message_outcomes(spark, *paths), "src_offset", "fate"
    ) == {4: "superseded", 5: "current"}
    assert [
        collect_sorted_rows(df, "src_partition", "src_offset") for df in parse_inputs
    ] == [[(0, 4), (0, 5)]]


def test_change_detection_shuffles_only_hashes(spark, store, given, watch, as_if_large):
    merge(spark, store, *make_incoming_rows())
    metrics = watch()
    changes_df = with_change_type(SilverSnapshot(store.snapshot())[SEARCH.table], given)
    metrics.note(changes_df)
    assert 0 < metrics.largest["Shuffle"] <= 32 * (STORED + ARRIVING)
    assert collect_sorted_rows(changes_df.groupBy("change").count()) == [
        ("inserted", ARRIVING),
        ("kept", STORED - 1),
        ("updated", 1),
    ]
