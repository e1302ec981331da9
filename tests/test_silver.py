"""Test silver attribution, backfill, merge and retention, including across batches and restarts."""

from __future__ import annotations

import os
import threading
import time
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from tests.builders import (
    NOON,
    at,
    bronze_rows,
    count_jobs,
    make_df,
    make_event_tables,
    make_bronze_row,
    collect_as_dict,
    collect_sorted_rows,
)
from viewlake.events import COMMERCE, ENGAGEMENT, KINDS, NOTIFICATION, SEARCH, TILE
from viewlake.plans.silver import intake, maintenance, queries, retention
from viewlake.plans.silver.attribution import EVIDENCE_KINDS, attributed_engagement
from viewlake.plans.silver.backfill import backfill, create_silver
from viewlake.plans.silver.merge import (
    merge_batch,
    refresh_attribution,
    run_merge,
    settle,
    start_merge,
)
from viewlake.plans.silver.parsing import QUARANTINE_TABLE
from viewlake.plans.silver.recovery import RECOVERED_TABLE, recover_late_rows
from viewlake.plans.silver.tables import (
    SilverSnapshot,
    import_history,
    with_change_type,
)
from viewlake.plans.silver.task_log import CLEANUP, MERGE, REFRESH, TASK_LOG
from viewlake.sources.broker import MESSAGE_SCHEMA, FolderBroker
from viewlake.sources.dataset import RETENTION_SCHEMA, RETENTION_TABLE, Dataset
from viewlake.sources.store import Snapshot

TICK = 0.000001
SIX_HOURS = 6 * 3600
TODAY = (NOON.date() - date(1970, 1, 1)).days
ATTRIBUTION_KINDS = (*EVIDENCE_KINDS, ENGAGEMENT)


def merge(spark, store, *rows, kinds=(SEARCH,)):
    with store.transaction() as txn:
        merge_batch(txn, bronze_rows(spark, *rows), kinds)


@pytest.fixture
def days_read(monkeypatch) -> dict[str, set]:
    """Track which partitions are read from each stored table."""
    partitions_read, original_read = {}, Snapshot.read

    def read_and_track(self, name, partitions=None):
        selected = {
            partition
            for partition in self.partitions(name)
            if partitions is None or partition in partitions
        }
        partitions_read[name] = partitions_read.get(name, set()) | selected
        return original_read(self, name, partitions)

    monkeypatch.setattr(Snapshot, "read", read_and_track)
    return partitions_read


def current(store, kind):
    return SilverSnapshot(store.snapshot())[kind.table]


def searches(store) -> dict:
    return collect_as_dict(current(store, SEARCH), "event_id", "query")


def sources(store) -> dict:
    return collect_as_dict(current(store, ENGAGEMENT), "event_id", "play_source")


def test_attribution_bounds_and_precedence(spark):
    def make_search(seconds, content_id="c"):
        return SEARCH, {"occurred_at": at(seconds), "clicked_content_id": content_id}

    def make_notification(seconds, cta_clicked=True):
        return NOTIFICATION, {"occurred_at": at(seconds), "cta_clicked": cta_clicked}

    def make_tile(seconds):
        return TILE, {
            "occurred_at": at(seconds),
            "clicked": True,
            "content_id": "other",
        }

    cases = [
        ("home_row", '{"source": "x", "source": "tile_click"}', [make_search(0)]),
        (
            "search",
            '{"inner": {"source": "tile_click"}}',
            [make_search(-60), make_search(-60), make_notification(0), make_tile(0)],
        ),
        (
            "notification",
            '[{"source": "tile_click"}]',
            [make_search(-60 - TICK), make_notification(-SIX_HOURS), make_tile(0)],
        ),
        (
            "browse_row",
            '{"source": "tile_click"} x',
            [
                make_search(0, "other"),
                make_notification(-SIX_HOURS - TICK),
                make_tile(-60),
            ],
        ),
        (
            "unknown",
            None,
            [
                make_search(TICK),
                make_notification(0, None),
                make_tile(-60 - TICK),
                make_tile(TICK),
            ],
        ),
    ]
    rows = {
        kind: [{"event_id": "nobody", "user_id": None, "clicked": True}]
        for kind in (ENGAGEMENT, TILE)
    }
    for user, extra, evidence in cases:
        rows[ENGAGEMENT].append(
            {"event_id": user, "user_id": user, "content_id": "c", "extra": extra}
        )
        for kind, fields in evidence:
            rows.setdefault(kind, []).append({"user_id": user, **fields})
    play_sources = collect_as_dict(
        attributed_engagement(make_event_tables(spark, rows)), "event_id", "play_source"
    )
    assert play_sources == {
        "nobody": "unknown",
        **{source: source for source, _, _ in cases},
    }


@pytest.mark.parametrize("settled", [False, True])
def test_merge_keeps_latest_version_regardless_of_batch_order(spark, store, settled):
    history = make_event_tables(
        spark, {SEARCH: [{"event_id": "old", "received_at": at(days=9)}, {}]}
    )
    import_history(history, store, [SEARCH])
    correction = make_bronze_row(SEARCH, 2, event_id="old", query="fixed")
    merge(
        spark,
        store,
        make_bronze_row(SEARCH, 1, at(5), event_id="a", query="newest"),
        correction,
    )
    if settled:
        with store.transaction() as txn:
            settle(txn)
    merge(
        spark,
        store,
        make_bronze_row(SEARCH, 9, at(4), event_id=" a ", query="older"),
        make_bronze_row(SEARCH, 0, at(5), event_id="a"),
    )
    assert searches(store) == {"a": "newest", "old": "fixed", "e1": None}
    changes = collect_as_dict(
        with_change_type(current(store, SEARCH), history[SEARCH.table]),
        "event_id",
        "change",
    )
    assert changes == {"a": "inserted", "old": "updated", "e1": "kept"}


def test_merge_does_not_read_or_rewrite_unrelated_partitions(
    spark, sample_dir, store, days_read
):
    old_rows = [{"occurred_at": at(days=-30)}]
    import_history(make_event_tables(spark, dict.fromkeys(KINDS, old_rows)), store)
    snapshot_before = store.snapshot()
    batch_df = Dataset(spark, sample_dir)["bronze_events"]
    with store.transaction() as txn:
        assert count_jobs(spark, lambda: merge_batch(txn, batch_df)) <= 51
    for kind in KINDS:
        assert not days_read.get(kind.table)
        assert store.snapshot().folders(kind.table) == snapshot_before.folders(
            kind.table
        )


def test_attribution_refresh_reads_only_affected_partitions(spark, store, days_read):
    event_times = {"long ago": at(days=-5), "after midnight": at(hours=13)}
    history = make_event_tables(
        spark,
        {
            ENGAGEMENT: [
                {"event_id": event_id, "occurred_at": ts}
                for event_id, ts in event_times.items()
            ]
        },
    )
    import_history(history, store, ATTRIBUTION_KINDS)
    assert refresh_attribution(store, NOON) == 0
    clicked_notification = make_bronze_row(
        NOTIFICATION, 0, event_id="n", occurred_at=at(hours=11), cta_clicked=True
    )
    merge(spark, store, clicked_notification, kinds=[NOTIFICATION])

    days_read.clear()
    assert (refresh_attribution(store, NOON), days_read[ENGAGEMENT.table]) == (
        1,
        {TODAY + 1},
    )
    assert sources(store) == {"long ago": "unknown", "after midnight": "notification"}


def test_rejected_rows_are_quarantined_without_overwriting_valid_rows(spark, store):
    rows = [
        make_bronze_row(SEARCH, 0, at(SIX_HOURS), event_id="a", query="just in time"),
        make_bronze_row(SEARCH, 1, at(SIX_HOURS + TICK), event_id="a", query="late"),
        make_bronze_row(SEARCH, 2, event_id="b", occurred_at="never"),
        make_bronze_row(SEARCH, 3),
        make_bronze_row(SEARCH, 4, at(days=-1), event_id="c", query="early"),
    ]
    for _ in range(2):
        merge(spark, store, *rows)
        assert searches(store) == {"a": "just in time", "c": "early"}
        assert collect_as_dict(store.read(QUARANTINE_TABLE), "reason", "data") == {
            "late": rows[1][0],
            "no_time": rows[2][0],
            "no_event_id": rows[3][0],
        }


def test_known_play_source_is_preserved_until_backfill(spark, store, bronze):
    def make_engagement(offset, event_id):
        return make_bronze_row(
            ENGAGEMENT, offset, event_id=event_id, user_id=event_id, content_id="c"
        )

    first_batch = [
        make_engagement(0, "known"),
        make_engagement(1, "resent"),
        make_engagement(2, "waiting"),
    ]
    first_batch.append(
        make_bronze_row(TILE, 0, event_id="t", user_id="known", clicked=True)
    )
    second_batch = [
        make_engagement(3, "known"),
        make_engagement(4, "resent"),
        make_engagement(2, "waiting"),
    ]
    for user in ("known", "resent", "waiting"):
        second_batch.append(
            make_bronze_row(
                SEARCH, 0, event_id=user, user_id=user, clicked_content_id="c"
            )
        )

    merge(spark, store, *first_batch, kinds=ATTRIBUTION_KINDS)
    assert sources(store) == {
        "known": "browse_row",
        "resent": "unknown",
        "waiting": "unknown",
    }
    merge(spark, store, *second_batch, kinds=ATTRIBUTION_KINDS)
    assert sources(store) == {
        "known": "browse_row",
        "resent": "search",
        "waiting": "unknown",
    }
    assert [refresh_attribution(store, NOON) for _ in range(2)] == [1, 0]
    assert sources(store) == {
        "known": "browse_row",
        "resent": "search",
        "waiting": "search",
    }

    bronze.append(bronze_rows(spark, make_engagement(0, "known")))
    with store.transaction() as txn:
        backfill(txn, bronze, [ENGAGEMENT])
    assert set(sources(store).values()) == {"search"}


def test_merge_resumes_from_end_of_initial_backfill(spark, store, bronze):
    paths = str(bronze.folder), str(store.root)
    late_row = make_bronze_row(
        SEARCH, 0, at(days=3), event_id="late", query="backfilled"
    )
    bronze.append(bronze_rows(spark, late_row, make_bronze_row(SEARCH, 1)))
    first_snapshot = create_silver(spark, *paths)
    assert (
        collect_as_dict(
            first_snapshot[RETENTION_TABLE], "table_name", "retention_days"
        )[COMMERCE.label]
        == 365
    )

    retention.set_policy(
        store, make_df(spark, RETENTION_SCHEMA, [(SEARCH.label, 5, None, True)])
    )
    new_row = make_bronze_row(SEARCH, 2, event_id="new", query="both")
    bronze.append(
        bronze_rows(
            spark, new_row, make_bronze_row(SEARCH, 3), make_bronze_row(SEARCH, 4)
        )
    )
    second_snapshot = create_silver(spark, *paths)
    assert (
        second_snapshot[RETENTION_TABLE].count(),
        second_snapshot[QUARANTINE_TABLE].count(),
    ) == (1, 3)
    assert collect_sorted_rows(
        second_snapshot[SEARCH.table].exceptAll(first_snapshot[SEARCH.table]),
        "event_id",
    ) == [("new",)]

    # The merge skips the first load and processes only the second, which has two invalid rows.
    run_merge(bronze, store, NOON)
    task_log_df = store.read(TASK_LOG).filter(f"table_name = '{SEARCH.label}'")
    assert collect_sorted_rows(
        task_log_df, "dropped_rows", "updated_rows", "inserted_rows"
    ) == [(2, 0, 0)]
    assert (searches(store), store.read(QUARANTINE_TABLE).count()) == (
        {"late": "backfilled", "new": "both"},
        3,
    )


def test_streaming_merge_gives_same_result_with_small_micro_batches(
    spark, store, bronze
):
    for offset, query in ((2, "last"), (0, "first"), (1, "middle")):
        bronze.append(
            bronze_rows(
                spark, make_bronze_row(SEARCH, offset, event_id="a", query=query)
            )
        )
    for _ in range(2):
        start_merge(bronze, store, None, files_per_batch=1).awaitTermination()
        assert (searches(store), store.snapshot().version) == ({"a": "last"}, 3)


def test_restored_file_with_old_mtime_is_merged(spark, store, bronze):
    bronze.append(bronze_rows(spark, make_bronze_row(SEARCH, 0, event_id="fresh")))
    run_merge(bronze, store, NOON)
    bronze.append(
        bronze_rows(spark, make_bronze_row(SEARCH, 1, event_id="restored")),
        load="restored",
    )
    for file in Path(str(bronze.folder), SEARCH.bronze_table, "restored").iterdir():
        os.utime(file, (time.time() - 400 * 86_400,) * 2)
    run_merge(bronze, store, NOON)
    assert set(searches(store)) == {"fresh", "restored"}


def test_late_row_recovery_is_idempotent_and_preserves_newer_versions(spark, store):
    history_rows = {
        SEARCH: [
            {"event_id": event_id, "query": "given"}
            for event_id in ("updated", "same_values")
        ],
        ENGAGEMENT: [
            {
                "event_id": "e",
                "content_id": "c",
                "extra": '{"a": 1, "source": "tile_click"}',
            }
        ],
    }
    import_history(make_event_tables(spark, history_rows), store, ATTRIBUTION_KINDS)
    late_ts = at(days=1)
    rows = [
        make_bronze_row(
            SEARCH,
            0,
            late_ts,
            event_id="inserted",
            query="late",
            clicked_content_id="c",
        ),
        make_bronze_row(SEARCH, 1, late_ts, event_id="updated", query="late"),
        make_bronze_row(SEARCH, 2, late_ts, event_id="same_values", query="given"),
        make_bronze_row(SEARCH, 3, late_ts, event_id="superseded", query="late"),
        make_bronze_row(
            SEARCH,
            4,
            late_ts,
            event_id="superseded",
            query="on time",
            occurred_at=late_ts,
        ),
        make_bronze_row(SEARCH, 5, late_ts),
        make_bronze_row(ENGAGEMENT, 0, late_ts, event_id="e", content_id="c"),
    ]
    merge(spark, store, *rows, kinds=ATTRIBUTION_KINDS)
    for _ in range(2):
        recover_late_rows(store)
    expected = {
        "inserted": "late",
        "updated": "late",
        "same_values": "given",
        "superseded": "on time",
    }
    assert (searches(store), sources(store)) == (expected, {"e": "search"})
    assert collect_as_dict(store.read(RECOVERED_TABLE), "event_id", "outcome") == {
        "e": "updated",
        **{event_id: event_id for event_id in expected},
    }
    assert collect_sorted_rows(store.read(QUARANTINE_TABLE), "reason") == [
        ("no_event_id",)
    ]


def test_intake_restart_after_bronze_write_creates_no_duplicates(
    spark, store, bronze, tmp_path, monkeypatch
):
    # The last payload is intentionally malformed JSON.
    payloads = [
        *(
            make_bronze_row(SEARCH, 0, event_id="a", query=query)[0].encode()
            for query in ("first", "second")
        ),
        b"{}",
        b"{",
    ]
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [
            (SEARCH.topic, 0, offset, None, payload, NOON)
            for offset, payload in enumerate(payloads)
        ],
    )
    paths = (str(tmp_path / "log"), str(bronze.folder), str(store.root))
    original_resume_load = intake.resume_load
    FolderBroker(spark, paths[0]).restore(messages_df)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(
            intake,
            "resume_load",
            lambda *args, **kwargs: original_resume_load(*args, **kwargs) / 0,
        )
        intake.run_intake(spark, *paths)
    intake.run_intake(spark, *paths)
    outcomes = collect_as_dict(
        intake.get_message_outcomes(spark, *paths), "src_offset", "fate"
    )
    assert outcomes == dict(
        enumerate(["superseded", "current", "no_event_id", "malformed"])
    )
    assert (bronze.read().count(), searches(store)) == (3, {"a": "second"})


def test_cleanup_drops_and_lists_expired_partitions_without_rewriting_others(
    spark, store
):
    import_history(
        make_event_tables(
            spark, {SEARCH: [{"occurred_at": at(days=-age)} for age in range(6)]}
        ),
        store,
        [SEARCH],
    )
    retention.set_policy(
        store, make_df(spark, RETENTION_SCHEMA, [(SEARCH.label, 2, None, True)])
    )
    folders_before = store.snapshot().folders(SEARCH.table)
    assert retention.clean_up(store, NOON) == {SEARCH.label: 3}
    assert store.snapshot().folders(SEARCH.table) == {
        path: day for path, day in folders_before.items() if day >= TODAY - 2
    }
    expired_paths = {
        str(store.root / SEARCH.table / path)
        for path, day in folders_before.items()
        if day < TODAY - 2
    }
    assert len(expired_paths) == 3 and expired_paths <= set(store.unused_folders())


def test_cleanup_retains_cutoff_date_null_dates_and_disabled_tables(spark, store):
    cutoff = at(hours=-12, days=-10)
    rows = [
        {"occurred_at": ts} for ts in (cutoff - timedelta(microseconds=1), cutoff, None)
    ]
    import_history(
        make_event_tables(spark, {SEARCH: rows, TILE: rows, COMMERCE: rows}),
        store,
        [SEARCH, TILE, COMMERCE],
    )
    policy = [
        (SEARCH.label, 10, None, True),
        (TILE.label, 10, at(-1), False),
        (COMMERCE.label, 2**62, None, True),
    ]
    retention.set_policy(
        store, make_df(spark, RETENTION_SCHEMA, [*policy, ("OTHER", 1, None, True)])
    )

    assert [retention.clean_up(store, NOON)[SEARCH.label] for _ in range(2)] == [1, 0]
    report_df = retention.build_cleanup_report(SilverSnapshot(store.snapshot()), NOON)
    assert collect_sorted_rows(
        report_df,
        "table_name",
        "rows_deleted",
        "rows_kept",
        "oldest_kept_date",
        "last_cleanup_ts",
    ) == [
        (COMMERCE.label, 0, 3, date(2025, 5, 30), NOON),
        (SEARCH.label, 1, 2, date(2025, 5, 31), NOON),
        (TILE.label, 0, 3, date(2025, 5, 30), at(-1)),
    ]


def test_maintenance_cycle_can_restart_after_failure_between_tasks(
    spark, store, bronze, monkeypatch
):
    import_history(
        make_event_tables(
            spark, {SEARCH: [{"event_id": "expired", "occurred_at": at(days=-91)}]}
        ),
        store,
        [SEARCH],
    )
    bronze.append(bronze_rows(spark, make_bronze_row(SEARCH, 0, event_id="new")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(maintenance, "clean_up", lambda *_: 1 / 0)
        maintenance.run_cycle(bronze, store, NOON)
    assert set(searches(store)) == {"expired", "new"}

    maintenance.run_cycle(bronze, store, NOON)
    assert (SEARCH.label, 0, 0, 1, 1, 1, None) in collect_sorted_rows(
        maintenance.build_cycle_report(SilverSnapshot(store.snapshot()), NOON)
    )


def test_tasks_are_scheduled_in_configured_time_zone(store, bronze):
    # Noon UTC is 22:00 in Sydney in June.
    expected = {
        0: [MERGE, REFRESH, CLEANUP],
        115: [MERGE],
        120: [MERGE, REFRESH],
        235: [MERGE],
        240: [MERGE, CLEANUP],
        245: [MERGE],
        9000: [MERGE, REFRESH, CLEANUP],
    }
    sydney = ZoneInfo("Australia/Sydney")
    for minute, tasks in expected.items():
        assert (
            maintenance.run_due_tasks(bronze, store, at(minutes=minute), sydney)
            == tasks
        )


def test_maintenance_service_runs_until_stopped(store, bronze, monkeypatch):
    stop_event, run_times = threading.Event(), []

    def record_run(*args):
        run_times.append(args[2])
        if len(run_times) == 3:
            stop_event.set()

    monkeypatch.setattr(maintenance, "run_due_tasks", record_run)
    maintenance.operate(bronze, store, stop_event, interval=timedelta(milliseconds=20))
    assert len(set(run_times)) == 3


def test_scheduled_tasks_follow_cadence_and_match_single_cycle_row_counts(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    task_log_df = queries.silver_scheduled_tasks(spark, data_dir)
    cycle_df = queries.silver_maintenance_cycle(spark, data_dir)
    runs = collect_sorted_rows(task_log_df.select("task", "run_time").distinct())
    merges, refreshes, cleanups = (
        [run_time for run_task, run_time in runs if run_task == task]
        for task in (MERGE, REFRESH, CLEANUP)
    )
    load_times = [
        load_time
        for (load_time,) in collect_sorted_rows(
            Dataset(spark, data_dir)["bronze_events"], "ingested_at"
        )
    ]
    for run_times, interval, hour in (
        (refreshes, timedelta(hours=6), 0),
        (cleanups, timedelta(days=1), 2),
    ):
        assert (run_times[0] - NOON.replace(hour=hour)) % interval == timedelta()
        assert {later - earlier for earlier, later in pairwise(run_times)} == {interval}
        assert (
            run_times[0] - interval <= load_times[0]
            and load_times[-1] < run_times[-1] + interval
        )
    assert all(
        any(
            timedelta() < run_time - load_time <= timedelta(hours=6)
            for run_time in merges
        )
        for load_time in load_times
    )

    # Compare net counts: an event that expires between two merges and is then corrected is deleted and reinserted.
    def get_net_row_counts(report_df):
        growth_df = report_df.selectExpr(
            "table_name", "dropped_rows", "inserted_rows - deleted_rows as growth"
        )
        return collect_sorted_rows(growth_df.groupBy("table_name").sum())

    assert get_net_row_counts(task_log_df) == get_net_row_counts(cycle_df)
    assert len(get_net_row_counts(task_log_df)) == len(KINDS)
