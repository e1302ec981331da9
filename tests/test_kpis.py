"""Test KPI definitions on small inputs with hand-computed expected values."""

from __future__ import annotations

import pytest

from tests.builders import NOON, at, make_event_tables, collect_sorted_rows
from viewlake.events import (
    BROWSE,
    COMMERCE,
    ENGAGEMENT,
    NOTIFICATION,
    SEARCH,
    SESSION,
    TILE,
)
from viewlake.functions.times import DateRange
from viewlake.plans.kpis.products import Kpis

TICK = 0.000001
DAY = 86_400


def test_funnel_counts_tile_browse_pairs_and_groups_null_surface_separately(spark):
    tiles = [
        {"clicked": True, "conversion_flag": True, "conversion_latency_sec": 10},
        {"conversion_latency_sec": 31},
        {"conversion_latency_sec": 0},
        {"session_id": None},
    ]
    browses = [
        {"surface": "unknown", "occurred_at": at(seconds)}
        for seconds in (-120, 120, 120 + TICK)
    ]
    funnel = Kpis(
        make_event_tables(
            spark, {TILE: tiles, BROWSE: [*browses, {"session_id": None}]}
        )
    ).discovery_funnel()
    assert collect_sorted_rows(funnel.drop("row_id", "position")) == [
        (NOON, "unknown", False, 6, 2, 2, 0.3333, 1.0, 20.5),
        (NOON, "unknown", True, 1, 0, 0, 0.0, None, None),
    ]


def test_date_filter_keeps_join_matches_just_outside_range(spark):
    tables = {
        TILE: [{"occurred_at": at(hours=-12)}],
        BROWSE: [{"surface": "home", "occurred_at": at(-120, hours=-12)}],
    }
    micro_intent = Kpis(
        make_event_tables(spark, tables), DateRange(NOON.date(), NOON.date())
    ).micro_intent()
    assert collect_sorted_rows(micro_intent, "surface", "impressions") == [("home", 1)]


def test_notification_counts_once_per_play_within_inclusive_24_hour_window(spark):
    plays = [
        {"action": "play", "occurred_at": at(30 + seconds)}
        for seconds in (-TICK, 0, 30, 600, DAY, DAY + TICK)
    ]
    notifications = [
        {"occurred_at": at(30), "cta_clicked": True},
        {"user_id": "idle", "opened_ts": NOON},
    ]
    daily_metrics = Kpis(
        make_event_tables(spark, {NOTIFICATION: notifications, ENGAGEMENT: plays})
    ).notification_to_play()
    assert collect_sorted_rows(daily_metrics) == [
        (NOON.date(), 5, 1, 4, 4, 5.5, 0.2, 0.8, 0.8, 1.0)
    ]


def test_null_friction_inputs_are_skipped_in_heatmap_and_zero_filled_in_adjusted_cvr(
    spark,
):
    sessions = [
        {"join_time_ms": 100, "rebuffer_sec": 0, "rebuffer_count": 1},
        {"join_time_ms": 300, "rebuffer_sec": 10, "rebuffer_count": 1},
        {"join_time_ms": None, "rebuffer_sec": 5},
    ]
    kpis = Kpis(
        make_event_tables(
            spark,
            {SESSION: sessions, TILE: [{"clicked": True, "conversion_flag": True}]},
        )
    )
    assert collect_sorted_rows(
        kpis.friction_heatmap(), "avg_friction_score", "sessions"
    ) == [(0.75, 3)]
    adjusted_cvr = collect_sorted_rows(
        kpis.friction_adjusted_cvr(),
        "impressions",
        "cvr",
        "cvr_adj_friction",
        "avg_friction_score",
    )
    assert adjusted_cvr == [(3, 1.0, 0.5833, pytest.approx((0 + 1.5 + 0.25) / 3))]


def test_slot_quality_uses_dense_rank_with_nulls_first(spark):
    converted = {"clicked": True, "conversion_flag": True}
    outcomes = [{}, converted, converted, {"clicked": True}]
    tiles = [
        {"position": position, **outcome}
        for position, outcome in enumerate(outcomes, 1)
    ]
    quality = Kpis(make_event_tables(spark, {TILE: tiles})).slot_quality()
    expected = [(1, None, 1), (2, 0.8, 2), (3, 0.8, 2), (4, 0.4, 3)]
    assert (
        collect_sorted_rows(quality, "position", "slot_quality_score", "quality_rank")
        == expected
    )


def test_time_to_value_can_be_negative_and_null_user_matches_no_plays(spark):
    plays = [
        {"action": "play", "occurred_at": at(-61), "user_id": user}
        for user in ("u", None, "untouched")
    ]
    searches = [{"user_id": user} for user in ("u", None, None)]
    daily_metrics = Kpis(
        make_event_tables(spark, {SEARCH: searches, ENGAGEMENT: plays})
    ).time_to_value()
    assert collect_sorted_rows(daily_metrics) == [(NOON.date(), 2, 1, -2.0, 0.5)]


def test_renewal_cohort_starts_at_first_signup(spark):
    steps = [
        (-40, "view_pricing", None),
        (0, "trial_start", None),
        (30, "subscribe", True),
        (31, "success", True),
    ]
    commerce = [
        {"occurred_at": at(days=day), "flow_step": step, "renewal_flag": flag}
        for day, step, flag in steps
    ]
    cohort_month = NOON.date().replace(day=1)
    cohorts = Kpis(make_event_tables(spark, {COMMERCE: commerce})).renewal_cohort()
    assert collect_sorted_rows(cohorts) == [
        (cohort_month, 0, 1, 0, 0.0),
        (cohort_month, 1, 1, 1, 1.0),
    ]
