"""End-to-end query tests on small synthetic tables with hand-computed expected values."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import write_tables
from tests.builders import (
    NOON,
    at,
    make_bronze_row,
    collect_as_dict,
    collect_sorted_rows,
)
from viewlake.events import (
    BROWSE,
    COMMERCE,
    ENGAGEMENT,
    NOTIFICATION,
    SEARCH,
    SESSION,
    TILE,
    EventKind,
)
from viewlake.plans.dashboard import queries as dashboard
from viewlake.plans.gold import queries as gold
from viewlake.plans.ingest import queries as ingest
from viewlake.plans.insights import queries as insights
from viewlake.plans.kpis import queries as kpis
from viewlake.plans.silver import queries as silver
from viewlake.sources.bronze import BRONZE_COLUMNS

TODAY = date(2025, 6, 10)
TOMORROW = date(2025, 6, 11)
TICK = 0.000001
CLICKED = {"clicked": True}
CONVERTED = {"clicked": True, "conversion_flag": True}


@pytest.fixture(scope="module")
def dataset(tmp_path_factory):
    """Return a factory that writes test tables. Events default to the same user and session, at noon."""

    def write_dataset(tables: dict[EventKind | str, list[dict]]) -> str:
        defaults = {
            "occurred_at": NOON,
            "received_at": NOON,
            "user_id": "u",
            "session_id": "s",
        }
        rows_by_table = {
            getattr(kind, "table", kind): [
                {"event_id": f"e{n}", **defaults, **row} for n, row in enumerate(rows)
            ]
            for kind, rows in tables.items()
        }
        return write_tables(tmp_path_factory.mktemp("by-hand"), rows_by_table)

    return write_dataset


def approx_rows(*rows: tuple) -> list:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def two_days(dataset) -> str:
    """Write three groups of impressions. Friction is 0 in session ``calm`` and 0.5 in session ``rough``.

    day       session  surface  position  tiles  clicks  conversions  dwell
    today     calm     home     1         4      2       1            100
    tomorrow  rough    home     1         2      2       2            300
    tomorrow  lost     (none)   2         1      0       0            0
    """
    low_friction = {
        "session_id": "calm",
        "row_id": "r",
        "position": 1,
        "content_id": "c",
    }
    high_friction = {**low_friction, "session_id": "rough", "occurred_at": at(days=1)}
    tiles = [
        {**low_friction, "dwell_ms": 100, **outcome} for outcome in ({}, {}, CLICKED)
    ]
    tiles.append(
        {
            **low_friction,
            **CONVERTED,
            "dwell_ms": 0,
            "preview_watch_ms": 50,
            "conversion_latency_sec": 10,
        }
    )
    tiles += [
        {
            **high_friction,
            **CONVERTED,
            "dwell_ms": 300,
            "conversion_latency_sec": seconds,
        }
        for seconds in (20, 40)
    ]
    tiles.append(
        {
            **high_friction,
            "session_id": "lost",
            "position": 2,
            "content_id": "other",
            "dwell_ms": 0,
        }
    )
    prior_period_end = at(-TICK, days=-21, hours=-12)
    sessions = [
        {**low_friction, "country": "NZ", "join_time_ms": 100},
        {**high_friction, "country": "AU", "join_time_ms": 300},
        {"user_id": "v", "occurred_at": prior_period_end},
    ]
    engagements = [
        {"action": "play", "occurred_at": at(minutes=10)},
        {"action": "pause"},
        *(
            {"funnel_stage": "conversion", "occurred_at": prior_period_end}
            for _ in range(4)
        ),
    ]
    browses = [
        {**session, "surface": "home"} for session in (low_friction, high_friction)
    ]
    return dataset(
        {TILE: tiles, BROWSE: browses, SESSION: sessions, ENGAGEMENT: engagements}
    )


PANELS = {
    "headline": ((), [(2, 1, 100.0, 1, 4, -75.0, 0.3)]),
    "country_headline": (
        (),
        [("AU", 2, 0, None, 1, 4, -75.0), ("unknown", 0, 1, -100.0, 0, 0, None)],
    ),
    "funnel_extract": (
        (
            "hr",
            "surface",
            "impressions",
            "ctr",
            "cvr_click_to_play",
            "median_time_to_play_sec",
        ),
        [
            (NOON, "home", 4, 0.5, 0.5, 10.0),
            (at(days=1), "home", 2, 1.0, 1.0, 30.0),
            (at(days=1), "unknown", 1, 0.0, None, None),
        ],
    ),
    "funnel_summary": ((), [(7, 4, 3, 0.5, 0.75, 20.0, "home", "home")]),
    # The last three of title c's six exposures convert; the other title adds one unconverted first exposure.
    "decay_summary": ((), [(0.5, 6, 7, 3)]),
    # Only one slot has a CVR, so its min-max range is zero and CVR contributes nothing to either score.
    "slot_scorecard": (
        ("place", "slot", "slot_quality_score", "mean_score", "mean_ctr", "mean_cvr"),
        [
            (1, "home - Row r / Pos 1", 0.6, 0.3, 0.33335, 0.75),
            (2, "unknown - Row r / Pos 2", 0.0, 0.3, 0.33335, 0.75),
        ],
    ),
    "micro_extract": (
        ("day_date", "surface", "avg_dwell_ms", "ctr"),
        [
            (TODAY, "home", 100.0, 0.5),
            (TOMORROW, "home", 300.0, 1.0),
            (TOMORROW, "unknown", None, 0.0),
        ],
    ),
    "micro_by_surface": (
        (),
        [("home", 200.0, 50.0, 0.75, 0.75), ("unknown", None, None, 0.0, None)],
    ),
    "time_to_value_summary": ((), [(2, 1, 0.5, 10.0)]),
    "friction_extract": (
        ("day_date", "surface", "cvr_adj_friction", "avg_friction_score"),
        [
            (TODAY, "home", 0.5, 0.0),
            (TOMORROW, "home", 0.5, 0.5),
            (TOMORROW, "unknown", None, -0.25),
        ],
    ),
    "cvr_trend": (
        (),
        [
            (TODAY, "CVR (friction-adjusted)", 0.5),
            (TODAY, "CVR (unadjusted)", 0.5),
            (TOMORROW, "CVR (friction-adjusted)", 0.5),
            (TOMORROW, "CVR (unadjusted)", 1.0),
        ],
    ),
    # With no matching session, join time defaults to 0, which min-max normalizes to -0.5.
    "friction_trend": (
        (),
        [(TODAY, 0.0, 0.0, 0.0625, 0.125), (TOMORROW, 0.125, 0.0, 0.0625, 0.125)],
    ),
    "surface_breakdown": (
        (),
        [("home", 0.25, 0.75, 0.5, 6), ("unknown", -0.25, None, None, 1)],
    ),
    "experience_summary": ((), [(0.75, 0.5, 0.5, 0.0)]),
}


@pytest.mark.parametrize("panel", PANELS)
def test_dashboard_panel(spark, two_days, panel):
    columns, expected = PANELS[panel]
    assert collect_sorted_rows(
        getattr(dashboard, f"dashboard_{panel}")(spark, two_days), *columns
    ) == approx_rows(*expected)


def test_dashboard_refresh_writes_all_panels_including_empty(spark, two_days):
    expected_counts = {panel: len(rows) for panel, (_, rows) in PANELS.items()} | {
        "date_ranges": 6,
        "top_slots": 0,
    }
    row_counts = collect_as_dict(
        dashboard.dashboard_refresh(spark, two_days), "panel", "row_count"
    )
    assert len(row_counts) == 13 and row_counts.items() <= expected_counts.items()


def test_date_presets_use_latest_event_date_excluding_browse(spark, dataset):
    data_dir = dataset(
        {
            SEARCH: [{"occurred_at": at(days=-3)}],
            COMMERCE: [{}],
            BROWSE: [{"occurred_at": at(days=9)}],
        }
    )
    ranges = collect_sorted_rows(
        dashboard.dashboard_date_ranges(spark, data_dir),
        "preset",
        "start_date",
        "end_date",
        "prior_start",
    )
    assert ranges == [
        ("custom", date(2025, 6, 7), TODAY, date(2025, 6, 3)),
        ("last_30_days", date(2025, 5, 11), TODAY, date(2025, 4, 10)),
        ("last_7_days", date(2025, 6, 3), TODAY, date(2025, 5, 26)),
        ("last_90_days", date(2025, 3, 12), TODAY, date(2024, 12, 11)),
        ("last_month", date(2025, 5, 1), date(2025, 5, 31), date(2025, 3, 31)),
        ("this_month", date(2025, 6, 1), TODAY, date(2025, 5, 22)),
    ]


def test_top_slots_require_over_50_impressions_and_are_limited_to_30(spark, dataset):
    def make_tiles(position, impressions, plays):
        return [
            {
                "row_id": "r",
                "position": position,
                "conversion_flag": n < plays,
                **CLICKED,
            }
            for n in range(impressions)
        ]

    data_dir = dataset(
        {
            TILE: make_tiles(0, 50, 50)
            + make_tiles(1, 51, 51)
            + [t for n in range(2, 40) for t in make_tiles(n, 100, n)]
        }
    )
    top_slots = collect_sorted_rows(
        dashboard.dashboard_top_slots(spark, data_dir), "position", "slot", "avg_cvr"
    )
    assert top_slots == [
        (n, f"unknown - r/{n}", 1.0 if n == 1 else n / 100) for n in (1, *range(11, 40))
    ]
    assert collect_sorted_rows(
        dashboard.dashboard_top_slots_summary(spark, data_dir)
    ) == approx_rows((30, 2951, 1.0, 8.25 / 30))


def test_funnel_extract_is_limited_to_20000_rows_and_daily_extract_limit_is_optional(
    spark, dataset
):
    tiles = [
        {"position": n, "occurred_at": at(hours=-(n < 5)), "clicked": n == 77}
        for n in range(20_003)
    ]
    data_dir = dataset({TILE: tiles})
    positions = collect_sorted_rows(
        dashboard.dashboard_funnel_extract(spark, data_dir), "position"
    )
    assert positions == [(n,) for n in (0, 1, *range(5, 20_003))]
    assert dashboard.dashboard_micro_extract(spark, data_dir).count() == 20_003
    assert dashboard.dashboard_friction_extract(spark, data_dir).count() == 20_003
    assert [
        row.position
        for row in dashboard.dashboard_micro_extract(spark, data_dir, limit=2).collect()
    ] == [77, 0]


def test_exposure_decay(spark, two_days):
    converted_exposures = [(exposure, 1, 1, 1, 1.0, 1.0) for exposure in (4, 5, 6)]
    expected = [
        (1, 2, 0, 0, 0.0, 0.0),
        (2, 1, 0, 0, 0.0, 0.0),
        (3, 1, 1, 0, 1.0, 0.0),
        *converted_exposures,
    ]
    assert collect_sorted_rows(kpis.exposure_decay(spark, two_days)) == expected


def test_position_bias_controls_for_title_attractiveness(spark, dataset):
    # Each title's CTR halves at position 2, which mostly shows the more attractive title.
    click_stats = [
        ("hit", 1, 10, 8),
        ("hit", 2, 20, 8),
        ("dud", 1, 20, 4),
        ("dud", 2, 10, 1),
        ("dud", 3, 5, 0),
    ]
    tiles = [
        {
            "content_id": title,
            "row_id": "r",
            "position": position,
            "clicked": n < clicks,
        }
        for title, position, impressions, clicks in click_stats
        for n in range(impressions)
    ]
    bias = collect_as_dict(
        insights.slot_position_bias(spark, dataset({TILE: tiles})),
        "position",
        "relative_bias",
    )
    assert bias == pytest.approx({1: 1, 2: 0.5, 3: 0})


def test_experiment_readout_counts_tiles_once_and_uses_user_level_standard_error(
    spark, dataset
):
    sessions = [
        {"experiment_id": "x", "variant": "A", "user_id": user}
        for user in ("u", "u", "v", "idle")
    ]
    tiles = [
        CONVERTED,
        {},
        {},
        {},
        {"user_id": "v", **CLICKED},
        {"session_id": "other", **CLICKED},
    ]
    readout = insights.experiment_readout(
        spark, dataset({SESSION: sessions, TILE: tiles})
    )
    assert collect_sorted_rows(readout) == approx_rows(
        ("x", "A", 3, 3, 5, 2, 1, 0.4, 0.5, 0.625, 0.375)
    )


def test_search_converts_when_clicked_title_plays_within_one_minute(spark, dataset):
    searches = [
        {"query": " Space ", "clicked_content_id": "c", "latency_ms": 10},
        {
            "query": "SPACE",
            "clicked_content_id": "c",
            "latency_ms": 25,
            "occurred_at": at(-TICK),
        },
        {"query": "space", "results_returned": 0, "user_id": "v"},
    ]
    plays = [{"action": "play", "content_id": "c", "occurred_at": at(60)}] * 2
    result = insights.search_to_play(
        spark, dataset({SEARCH: searches, ENGAGEMENT: plays})
    )
    assert collect_sorted_rows(result) == [("space", 3, 2, 1, 2, 1, 17.5)]


def test_campaign_conversion_counts_each_notification_once(spark, dataset):
    push = {"campaign_id": "x", "channel": "push", "content_targeted_id": "c"}
    notifications = [
        {**push, "opened_ts": NOON, "cta_clicked": True},
        {**push, "user_id": "v"},
        {**push, "user_id": "w"},
    ]
    plays = [
        ("u", "c", 0),
        ("u", "c", 5),
        ("v", "other", 86_400),
        ("w", "c", 86_400 + TICK),
    ]
    plays = [
        {"action": "play", "user_id": user, "content_id": title, "occurred_at": at(s)}
        for user, title, s in plays
    ]
    result = insights.campaign_conversion(
        spark, dataset({NOTIFICATION: notifications, ENGAGEMENT: plays})
    )
    assert collect_sorted_rows(result) == [("x", "push", 3, 1, 1, 2, 1, 0.6667)]


def test_net_revenue_is_successful_payments_minus_refunds(spark, dataset):
    steps = [
        ("view_pricing", 999),
        ("start_checkout", 999),
        ("payment_attempt", 999),
        ("refund", 300),
    ]
    steps += [("success", 1000), ("success", None)]
    rows = [{"flow_step": step, "amount_cents": cents} for step, cents in steps]
    rows.append(
        {"flow_step": "payment_attempt", "failure_reason": "declined", "user_id": "v"}
    )
    result = insights.checkout_revenue(spark, dataset({COMMERCE: rows}))
    assert collect_sorted_rows(result) == [
        (date(2025, 6, 1), None, None, 1, 1, 2, 1, 2, 1, 1, 700)
    ]


def test_title_performance_avoids_join_fan_out(spark, dataset):
    title = {"content_id": "c"}
    tables = {
        TILE: [title | CONVERTED, title, title | {"user_id": None}, {}],
        SEARCH: [
            {"clicked_content_id": content_id}
            for content_id in ("c", "c", "found only")
        ],
        ENGAGEMENT: [title | {"action": action} for action in ("play", "play", "Play")],
        SESSION: [title | {"duration_sec": seconds} for seconds in (60, None, 30)],
    }
    expected = [
        ("c", 3, 1, 1, 1, 2, 2, 3, 90, 0.3333),
        ("found only", 0, 0, 0, 0, 1, 0, 0, 0, None),
    ]
    assert (
        collect_sorted_rows(insights.title_performance(spark, dataset(tables)))
        == expected
    )


def test_friction_lead_correlation_detects_conversion_drop_at_two_hour_lag(
    spark, dataset
):
    sessions = [
        {"occurred_at": at(hours=hour), "join_time_ms": join_ms}
        for hour, join_ms in enumerate([0, 200, 100])
    ]
    outcomes_by_hour = {
        2: [CONVERTED, CONVERTED],
        3: [CLICKED, CLICKED],
        4: [CONVERTED, CLICKED],
    }
    tiles = [
        {"occurred_at": at(hours=hour), **outcome}
        for hour, outcomes in outcomes_by_hour.items()
        for outcome in outcomes
    ]
    result = insights.friction_lead_correlation(
        spark, dataset({SESSION: sessions, TILE: tiles})
    )
    expected = [
        (0, 1, None),
        (1, 2, 1.0),
        (2, 3, -1.0),
        (3, 2, 1.0),
        (4, 1, None),
        (5, 0, None),
        (6, 0, None),
    ]
    assert collect_sorted_rows(result) == approx_rows(*expected)


def test_back_to_back_playbacks_are_not_concurrent(spark, dataset):
    intervals = [(0, 30), (30, 180), (40, 50), (55, 60), (10, 10), (20, 5), (300, 301)]
    sessions = [
        {"start_ts": at(minutes=start), "end_ts": at(minutes=end)}
        for start, end in intervals
    ]
    assert collect_sorted_rows(
        insights.playback_concurrency(
            spark, dataset({SESSION: [*sessions, {"start_ts": NOON}]})
        )
    ) == [
        (NOON, 4, 2, at(minutes=40), 4500.0),
        (at(hours=1), 1, 1, at(hours=1), 3600.0),
        (at(hours=2), 1, 1, at(hours=2), 3600.0),
        (at(hours=5), 1, 1, at(hours=5), 60.0),
    ]


def test_hourly_engagement_counts_distinct_non_null_ids(spark, dataset):
    rows = [
        {},
        {"session_id": "t", "occurred_at": at(3600 - TICK)},
        {"user_id": None, "session_id": None},
    ]
    rows.append({"occurred_at": at(3600), "extra": '{"source": "tile_click"}'})
    result = silver.hourly_engagement(spark, dataset({ENGAGEMENT: rows}))
    assert collect_sorted_rows(result) == [
        (TODAY, 12, None, "unknown", 3, 1, 2),
        (TODAY, 13, None, "home_row", 1, 1, 1),
    ]


def test_late_arrival_delay_counts_minute_boundaries(spark, dataset):
    def make_row(day, occurred, received):
        timestamps = (
            datetime(2025, 6, day, 10, *min_sec, tzinfo=timezone.utc)
            for min_sec in (occurred, received)
        )
        return dict(zip(("occurred_at", "received_at"), timestamps))

    searches = [
        make_row(12, (0, 59), (31, 0)),
        make_row(12, (0, 0), (30, 59)),
        make_row(12, (59, 0), (0, 0)),
    ]
    data_dir = dataset({SEARCH: [*searches, make_row(11, (0, 0), (59, 0))]})
    assert collect_sorted_rows(silver.late_arrivals(spark, data_dir)) == [
        (date(2025, 6, 12), "SEARCH", 3, 1, 33.33)
    ]


def test_days_since_cleanup_counts_calendar_days(spark, dataset):
    cleanup_times = {
        "never": None,
        "last night": at(-1, days=8, hours=12),
        "ahead": at(days=10),
    }
    policies = [
        {"table_name": name, "last_cleanup_ts": timestamp}
        for name, timestamp in cleanup_times.items()
    ]
    status = silver.retention_status(spark, dataset({"retention_config": policies}))
    assert collect_as_dict(status, "table_name", "days_since_cleanup") == {
        "never": None,
        "last night": 1,
        "ahead": -1,
    }


def test_friction_inputs_include_zero_join_time(spark, dataset):
    data_dir = dataset(
        {SESSION: [{"join_time_ms": 0, "rebuffer_sec": 3}] * 2 + [{"rebuffer_sec": 9}]}
    )
    assert (
        collect_sorted_rows(silver.session_friction_inputs(spark, data_dir))
        == [("u", None, NOON, TODAY, 12, 0, 3, None)] * 2
    )


@pytest.fixture(scope="module")
def landed_searches(dataset) -> str:
    """Write topic offsets 10-15 and bronze rows: 11 is loaded twice, 13 corrects it, and 14 has no event ID."""
    rows = [
        make_bronze_row(SEARCH, 11, event_id="a", latency_ms="7"),
        make_bronze_row(SEARCH, 11, at(5), event_id="a", latency_ms="7"),
        make_bronze_row(SEARCH, 13, at(9), event_id=" a ", latency_ms="slow"),
        make_bronze_row(
            SEARCH, 14, at(9), occurred_at="2025-02-30T00:00:00Z", results_returned=2.5
        ),
    ]
    message = {"src_topic": SEARCH.topic, "src_partition": 0, "published_at": NOON}
    messages = [{**message, "src_offset": offset} for offset in range(10, 16)]
    return dataset(
        {
            "bronze_events": [dict(zip(BRONZE_COLUMNS, row)) for row in rows],
            "topic_messages": messages,
        }
    )


def test_topic_message_counts_report_loaded_skipped_and_pending(spark, landed_searches):
    assert collect_sorted_rows(ingest.topic_message_counts(spark, landed_searches)) == [
        (SEARCH.topic, 0, 6, 10, 16, 3, 2, 1)
    ]


def test_bronze_row_counts_and_latest_rows(spark, landed_searches):
    table_stats = {
        name: tuple(stats)
        for name, *stats in collect_sorted_rows(
            ingest.bronze_row_counts(spark, landed_searches)
        )
    }
    assert (table_stats.pop("SEARCH_RAW"), list(table_stats.values())) == (
        (4, 3, NOON, at(9)),
        [(0, 0, None, None)] * 6,
    )
    assert collect_as_dict(
        ingest.bronze_newest_rows(spark, landed_searches), "table_name", "src_offset"
    ) == {"SEARCH_RAW": 14}


def test_duplicate_audit_distinguishes_reloads_from_corrections(spark, landed_searches):
    assert collect_sorted_rows(
        ingest.bronze_duplicate_events(spark, landed_searches)
    ) == [(SEARCH.topic, "a", 3, 2, 2, NOON, at(9))]


def test_field_quality_counts_missing_invalid_and_valid_values(spark, landed_searches):
    expected = [
        ("latency_ms", 4, 1, 1, 2),
        ("occurred_at", 4, 0, 1, 3),
        ("results_returned", 4, 3, 0, 1),
    ]
    assert (
        collect_sorted_rows(
            ingest.bronze_field_quality(spark, landed_searches).drop("src_topic")
        )
        == expected
    )


def test_star_schema_builds_dimensions_and_counts_orphaned_facts(spark, dataset):
    playback = {"content_id": "played", "location_id": "here", "country": "NZ"}
    sessions = [{**playback, "device_model": model} for model in ("TV", "tv")]
    tables = {
        SESSION: [*sessions, {}],
        TILE: [
            {"content_id": "shown", "user_id": "stranger"},
            {"content_id": "shown", "user_id": None},
        ],
        SEARCH: [{"clicked_content_id": "found"}, {"user_id": "stranger"}],
        ENGAGEMENT: [
            {"content_id": title} for title in ("unlisted", "unlisted", "found", None)
        ],
    }
    data_dir = dataset(tables)
    content_keys = {
        None: None,
        **{title: md5(title) for title in ("played", "shown", "found")},
    }
    assert (
        collect_as_dict(gold.dim_content(spark, data_dir), "content_id", "content_sk")
        == content_keys
    )
    assert collect_as_dict(
        gold.dim_device(spark, data_dir), "device_model", "device_sk"
    ) == {"TV": md5("TV"), "tv": md5("tv")}
    assert collect_sorted_rows(gold.dim_location(spark, data_dir)) == [
        (md5("here"), "here", "NZ")
    ]
    assert collect_sorted_rows(
        gold.gold_star_build(spark, data_dir).filter(
            F.col("table_name").startswith("fact")
        )
    ) == [
        ("fact_commerce", 0, 0, None),
        ("fact_engagement", 4, 0, 2),
        ("fact_notification", 0, 0, None),
        ("fact_search", 2, 1, None),
        ("fact_session", 3, 0, 0),
        ("fact_tile_impression", 2, 1, 0),
    ]
