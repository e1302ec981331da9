"""Tests for rebuilding, publishing and refreshing gold and dashboard tables, and for the CLI across all layers."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.builders import (
    NOON,
    at,
    bronze_rows,
    make_event_tables,
    make_bronze_row,
    collect_as_dict,
    collect_sorted_rows,
    write_files,
)
from tests.comparison import assert_same_table, connect_duckdb
from viewlake import cli
from viewlake.events import BROWSE, ENGAGEMENT, SEARCH, SESSION, TILE
from viewlake.operators import intervals
from viewlake.plans.dashboard import sql as dashboard_sql
from viewlake.plans.dashboard.refresh import refresh_dashboard
from viewlake.plans.gold import end_to_end
from viewlake.plans.gold.publish import publish_kpis
from viewlake.plans.gold.slot_funnel import (
    SLOT_FUNNEL,
    find_affected_days,
    daily_slot_funnel,
    refresh_slot_funnel,
)
from viewlake.plans.gold.star import register_slim_views, write_star
from viewlake.plans.silver.merge import merge_batch, settle
from viewlake.plans.silver.tables import SilverSnapshot, import_history
from viewlake.sources.store import Store


def line(**fields) -> str:
    return json.dumps({"occurred_at": NOON.isoformat(), "user_id": "u", **fields})


@pytest.fixture
def event_root(tmp_path) -> str:
    """Write one search and two engagement events, plus a later file that updates one engagement to a play."""
    files = {
        f"01/{ENGAGEMENT.file_name}": [
            line(event_id="a", action="pause"),
            line(event_id="b", action="play"),
        ],
        f"01/{SEARCH.file_name}": [line(event_id="s", clicked_content_id="c")],
        f"02/{ENGAGEMENT.file_name}": [
            line(event_id="a", action="play", content_id="c")
        ],
    }
    return write_files(tmp_path / "events", files)


def test_failed_rebuild_preserves_previous_star_schema(spark, store):
    write_star(
        make_event_tables(spark, {SESSION: [{"country": "NZ"}], SEARCH: [{}]}), store
    )
    incomplete_tables = make_event_tables(spark, {SESSION: [{"country": "AU"}]})
    del incomplete_tables[TILE.table]
    with pytest.raises(KeyError):
        write_star(incomplete_tables, store)
    register_slim_views(store.snapshot())
    assert collect_sorted_rows(
        spark.sql("select country, hour_bucket from sl_fact_search")
    ) == [("NZ", NOON)]


def test_rebuilding_one_fact_preserves_dim_time_rows_for_other_facts(spark, store):
    write_star(
        make_event_tables(spark, {SEARCH: [{}]}), store, ["fact_search", "dim_time"]
    )
    write_star(
        make_event_tables(spark, {SESSION: [{"occurred_at": at(hours=1)}]}),
        store,
        ["fact_session", "dim_time"],
    )
    assert collect_sorted_rows(store.read("dim_time"), "hour") == [(12,), (13,)]


def test_republishing_kpis_replaces_sql_views(spark, data_root, empty_dir, store):
    for data_dir, has_rows in ((str(data_root / "sf0.001"), True), (empty_dir, False)):
        row_counts = collect_as_dict(
            publish_kpis(spark, data_dir, str(store.root)), "product", "row_count"
        )
        assert [count > 0 for count in row_counts.values()] == [has_rows] * 10
        for prefix in ("", "sl_"):
            assert {
                product: spark.table(prefix + product).count() for product in row_counts
            } == row_counts


def test_slot_funnel_recomputes_only_affected_days(spark, store, tmp_path):
    tiles = [
        {"event_id": "untouched", "occurred_at": at(days=-9)},
        {"event_id": "moves", "occurred_at": at(days=-5)},
        {"event_id": "undated", "occurred_at": None},
        {"event_id": "after midnight", "occurred_at": at(30, hours=12)},
    ]
    gold = Store(spark, str(tmp_path / "gold"))
    import_history(make_event_tables(spark, {TILE: tiles}), store, [TILE, BROWSE])
    refresh_slot_funnel(store, gold)

    rows = [
        make_bronze_row(TILE, 0, event_id="moves"),
        make_bronze_row(TILE, 1, event_id="undated"),
    ]
    rows.append(
        make_bronze_row(
            BROWSE,
            0,
            event_id="before midnight",
            surface="home",
            occurred_at=at(-30, hours=12),
        )
    )
    with store.transaction() as txn:
        merge_batch(txn, bronze_rows(spark, *rows), [TILE, BROWSE])
    epoch_day = (NOON.date() - date(1970, 1, 1)).days
    assert find_affected_days(gold.snapshot(), store.snapshot()) == {
        None,
        epoch_day - 5,
        epoch_day,
        epoch_day + 1,
    }

    for _ in range(2):
        assert_refresh_equals_rebuild(store, gold)
        assert gold.snapshot().version == 2


def assert_refresh_equals_rebuild(silver: Store, gold: Store) -> None:
    refresh_slot_funnel(silver, gold)
    tables = SilverSnapshot(silver.snapshot())
    assert collect_sorted_rows(gold.read(SLOT_FUNNEL)) == collect_sorted_rows(
        daily_slot_funnel(tables[TILE.table], tables[BROWSE.table])
    )


@pytest.mark.parametrize("settled", [False, True])
def test_slot_funnel_handles_event_time_updates_to_and_from_max_date(
    spark, store, tmp_path, settled
):
    gold = Store(spark, str(tmp_path / "gold"))
    import_history(
        make_event_tables(spark, {TILE: [{"event_id": "t"}]}), store, [TILE, BROWSE]
    )
    refresh_slot_funnel(store, gold)
    for offset, timestamp in enumerate(
        ["9999-12-31T23:59:59Z", "2030-01-01T00:00:00Z"]
    ):
        rows = [
            make_bronze_row(
                event_type, offset, event_id="t", surface="home", occurred_at=timestamp
            )
            for event_type in (TILE, BROWSE)
        ]
        with store.transaction() as txn:
            merge_batch(txn, bronze_rows(spark, *rows), [TILE, BROWSE])
            if settled and offset:
                settle(txn)
        assert_refresh_equals_rebuild(store, gold)


@pytest.mark.parametrize("job", [publish_kpis, refresh_dashboard])
def test_publishing_job_joins_tiles_to_surfaces_once(
    spark, empty_dir, store, monkeypatch, job
):
    surface_joins = []
    original_join = intervals.join_by_key_size

    def join_spy(df, event_dfs, *args):
        surface_joins.extend(
            event_df for event_df in event_dfs if "surface" in event_df.columns
        )
        return original_join(df, event_dfs, *args)

    monkeypatch.setattr(intervals, "join_by_key_size", join_spy)
    job(spark, empty_dir, str(store.root))
    assert len(surface_joins) == 1


def test_stored_panels_match_sql_and_country_filter_applies_only_to_headline(
    spark, sample_dir, store
):
    connection = connect_duckdb(sample_dir)
    top_country = (
        connection.sql(dashboard_sql.DASHBOARD_COUNTRY_HEADLINE)
        .order("sessions desc")
        .limit(1)
        .to_arrow_table()
    )
    refresh_dashboard(
        spark,
        sample_dir,
        str(store.root),
        "last_30_days",
        top_country["country"].to_pylist(),
    )

    for panel, sql in dashboard_sql.PANELS.items():
        expected = connection.sql(sql).to_arrow_table()
        if panel == "headline":
            expected = top_country.drop_columns("country").append_column(
                "avg_slot_quality", expected["avg_slot_quality"]
            )
        assert_same_table(store.read(panel).toArrow(), expected)


def test_end_to_end_pipeline_recovers_from_failure_at_each_stage(
    spark, event_root, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "layers")
    for stage in ("Loader", "create_silver", "write_star"):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(end_to_end, stage, lambda *_, **__: 1 / 0)
            end_to_end.run_end_to_end(spark, event_root, output_dir)
    play_source_mix_df = end_to_end.run_end_to_end(spark, event_root, output_dir)
    assert collect_sorted_rows(play_source_mix_df) == [
        (NOON.date(), "search", 1, 50.0),
        (NOON.date(), "unknown", 1, 50.0),
    ]
    assert (
        spark.read.parquet(f"{output_dir}/bronze", recursiveFileLookup=True).count()
        == 4
    )


def test_cli_runs_each_layer_in_sequence(spark, event_root, tmp_path, capsys):
    topics, bronze, silver, gold = (
        str(tmp_path / layer) for layer in ("topics", "bronze", "silver", "gold")
    )
    for command in (
        ["publish", event_root, topics, "--key", "user_id"],
        ["land", topics, bronze, "--once"],
        ["backfill", bronze, silver],
        ["cycle", bronze, silver, "--at", "2025-06-11T02:00"],
        ["build-star", silver, gold],
    ):
        cli.main(command, spark)
    assert "4 records sent" in capsys.readouterr().out
    engagements_df = Store(spark, gold).read("fact_engagement")
    assert collect_as_dict(engagements_df, "event_id", "play_source") == {
        "a": "search",
        "b": "unknown",
    }

    statement = """select 'answer=' || sum(event_count) || '/' || (select count(*) from sl_fact_search)
        from hourly_engagement where tolerant_timestamp('1970-01-01 00:00:05') = timestamp_seconds(5)"""
    cli.main(["sql", statement, "--silver", silver, "--gold", gold], spark)
    assert "answer=2/1" in capsys.readouterr().out
    cli.main(
        ["sql", "select * from range(500)", "--output", str(tmp_path / "answer")], spark
    )
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 500
