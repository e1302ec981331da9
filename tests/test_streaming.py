"""Test that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    bronze_rows,
    events,
    make_event_tables,
    make_bronze_row,
    collect_as_dict,
    collect_sorted_rows,
)
from tests.comparison import assert_same_table, connect_duckdb
from viewlake.events import BROWSE, ENGAGEMENT, NOTIFICATION, SEARCH, TILE
from viewlake.sources.dataset import Dataset
from viewlake.sources.store import Store
from viewlake.streaming import sql
from viewlake.streaming.exposures import read_exposures, start_exposures
from viewlake.streaming.hourly_engagement import (
    read_hourly_engagement,
    start_hourly_engagement,
)
from viewlake.streaming.play_attribution import (
    RECENT_EVIDENCE,
    read_attributed_engagement,
    start_play_attribution,
)
from viewlake.streaming.replay import Replay
from viewlake.streaming.slot_counts import read_slot_counts, start_slot_counts
from viewlake.streaming.tile_surface import (
    RECENT_EVENTS,
    read_tile_surfaces,
    start_tile_surface,
)

# Job name -> (input tables, start function, result reader, SQL for the expected result).
JOBS = {
    "hourly engagement": (
        [ENGAGEMENT.table],
        lambda streams, store: start_hourly_engagement(*streams.values(), store, None),
        read_hourly_engagement,
        sql.STREAM_HOURLY_ENGAGEMENT,
    ),
    "tile surface": (
        [TILE.table, BROWSE.table],
        lambda streams, store: start_tile_surface(
            *streams.values(), store, None, fold_every=3
        ),
        read_tile_surfaces,
        sql.STREAM_TILE_SURFACE,
    ),
    "play attribution": (
        [ENGAGEMENT.table, SEARCH.table, NOTIFICATION.table, TILE.table],
        lambda streams, store: start_play_attribution(
            streams, store, None, fold_every=3
        ),
        read_attributed_engagement,
        sql.STREAM_PLAY_ATTRIBUTION,
    ),
    "exposures": (
        [TILE.table],
        lambda streams, store: start_exposures(
            *streams.values(), store, None, fold_every=2
        ),
        read_exposures,
        sql.STREAM_EXPOSURE_STATE,
    ),
    "slot counts": (
        ["bronze_events"],
        lambda streams, store: start_slot_counts(
            *streams.values(), store, None, fold_every=3
        ),
        read_slot_counts,
        sql.STREAM_CORRECTED_SLOT_COUNTS,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_recovers_from_failures_before_and_after_publish(
    spark, sample_dir, store, monkeypatch, job
):
    table_names, start_job, read_result, expected_sql = JOBS[job]
    tables = Dataset(spark, sample_dir)
    time_column, batch_days = (
        ("ingested_at", 1) if table_names == ["bronze_events"] else ("received_at", 35)
    )
    replay = Replay(
        spark,
        {name: tables[name] for name in table_names},
        time_column,
        timedelta(batch_days),
    )
    assert len(replay.starts) >= 4
    streams = {name: replay.stream(name) for name in table_names}
    original_publish = Store._publish

    def fail_before_publish(*_):
        raise OSError("lost the connection")

    def fail_after_publish(*args):
        original_publish(*args)
        fail_before_publish()

    for batch_index, _ in enumerate(replay):
        if failing_publish := {1: fail_after_publish, 3: fail_before_publish}.get(
            batch_index
        ):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost the connection"
            ):
                patch.setattr(Store, "_publish", failing_publish)
                start_job(streams, store).awaitTermination()
        start_job(streams, store).awaitTermination()
    assert_same_table(
        read_result(store).toArrow(),
        connect_duckdb(sample_dir).sql(expected_sql).to_arrow_table(),
    )


def test_future_timestamp_does_not_drop_on_time_events_and_closed_windows_expire(
    spark, store
):
    def make_play(occurred_hour, received_hour):
        return {
            "action": "play",
            "occurred_at": at(hours=occurred_hour),
            "received_at": at(hours=received_hour),
        }

    plays_df = events(
        spark,
        ENGAGEMENT,
        make_play(0, 0),
        make_play(90, 0),
        make_play(24, 30),
        make_play(54, 60),
        make_play(90, 90),
    )
    replay = Replay(spark, {"plays": plays_df}, "received_at", timedelta(days=1))
    for _ in replay:
        query = start_hourly_engagement(replay.stream("plays"), store, None)
        query.awaitTermination()
    expected = [
        (at(hours=hour), "play", count, 1, 1)
        for hour, count in ((0, 1), (24, 1), (54, 1), (90, 2))
    ]
    assert collect_sorted_rows(read_hourly_engagement(store)) == expected
    # Only the last two hourly windows remain in state, each with one count, one user and one session.
    assert sorted(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ) == [2, 4]


@pytest.mark.parametrize("fold_every", [1, 100])
def test_unmatched_tile_is_retracted_when_matching_browse_event_arrives(
    spark, store, fold_every
):
    boundary_event = {
        "surface": "home",
        "occurred_at": at(120),
        "received_at": at(120, hours=6),
    }
    tables = {
        "tiles": events(spark, TILE, {}),
        "browses": events(spark, BROWSE, boundary_event),
    }
    replay = Replay(spark, tables, "received_at", timedelta(hours=1))
    batch_results = []
    for _ in replay:
        start_tile_surface(
            replay.stream("tiles"), replay.stream("browses"), store, None, fold_every
        ).awaitTermination()
        batch_results.append(
            collect_sorted_rows(read_tile_surfaces(store), "browse_event_id", "surface")
        )
    assert batch_results == [[(None, None)], [("e0", "home")]]


def test_tile_join_evicts_expired_state(spark, store):
    daily_events = [
        {"occurred_at": at(900, days=day), "received_at": at(900, days=day)}
        for day in range(4)
    ]
    tables = {
        "tiles": events(spark, TILE, *daily_events),
        "browses": events(spark, BROWSE, *daily_events),
    }
    replay = Replay(spark, tables, "received_at", timedelta(days=1))
    replay.run(lambda streams: start_tile_surface(*streams.values(), store, None))
    matches = collect_as_dict(
        read_tile_surfaces(store), "tile_event_id", "browse_event_id"
    )
    assert matches == {f"e{day}": f"e{day}" for day in range(4)}
    assert collect_sorted_rows(store.read(RECENT_EVENTS), "event_id") == [
        ("e3",),
        ("e3",),
    ]


def test_higher_priority_evidence_updates_attribution_and_old_evidence_expires(
    spark, store
):
    rows_by_kind = {
        ENGAGEMENT: [{"content_id": "c"}],
        TILE: [
            {"clicked": True},
            {
                "clicked": True,
                "occurred_at": at(hours=-13),
                "received_at": at(hours=-7),
            },
        ],
        SEARCH: [{"clicked_content_id": "c", "received_at": at(hours=6)}],
    }
    tables = make_event_tables(spark, rows_by_kind)
    batch_results = []
    replay = Replay(spark, tables, "received_at", timedelta(hours=1))
    for _ in replay:
        start_play_attribution(
            {name: replay.stream(name) for name in tables}, store, None
        ).awaitTermination()
        batch_results.append(
            (
                collect_sorted_rows(read_attributed_engagement(store), "play_source"),
                store.read(RECENT_EVIDENCE).count(),
            )
        )
    assert batch_results == [([], 1), ([("browse_row",)], 1), ([("search",)], 2)]


@pytest.mark.parametrize("fold_every", [1, 2])
def test_correction_reassigns_impression_and_removes_empty_group(
    spark, store, bronze, fold_every
):
    for offset, hour, position in ((0, 0, 1), (2, 1, 2), (1, 2, 3)):
        row = make_bronze_row(
            TILE,
            offset,
            event_id="a",
            occurred_at=at(hours=hour),
            position=position,
            clicked=True,
        )
        bronze.append(bronze_rows(spark, row))
        start_slot_counts(
            bronze.read_stream(), store, None, fold_every
        ).awaitTermination()
    assert collect_sorted_rows(read_slot_counts(store)) == [
        (at(hours=1), None, 2, 1, 1, 0)
    ]
