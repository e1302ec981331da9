"""Test analyses that have no SQL equivalent against exact results and brute-force implementations."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests.builders import (
    NOON,
    at,
    events,
    make_df,
    make_event_tables,
    collect_as_dict,
    collect_sorted_rows,
)
from tests.comparison import connect_duckdb
from viewlake.events import KINDS, SEARCH, SESSION
from viewlake.functions.sql import IS_PLAY, tile_browse_pairs
from viewlake.functions.times import DateRange
from viewlake.plans.insights import estimates, queries
from viewlake.plans.insights.friction_effects import fit_weights
from viewlake.plans.insights.multi_touch import compute_removal_effects


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_five_percent(spark, folder):
    union_sql = " union all ".join(
        f"select occurred_at::date as day_date, user_id from {kind.table}"
        for kind in KINDS
    )
    activity = (
        connect_duckdb(folder)
        .sql(f"from ({union_sql}) where columns(*) is not null")
        .fetchall()
    )
    result = collect_sorted_rows(queries.approx_active_users(spark, folder))
    assert {day: count for day, count, *_ in result} == Counter(
        day for day, _ in activity
    )
    for day, _, *approx_counts in result:
        for window_days, estimate in zip((1, 7, 30), approx_counts):
            exact = len(
                {
                    user
                    for activity_date, user in set(activity)
                    if 0 <= (day - activity_date).days < window_days
                }
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_daily_sketches_support_single_day_overwrite_and_range_estimates(spark, store):
    yesterday_event = {"occurred_at": at(days=-1), "user_id": "a"}
    estimates.write_daily_user_sketches(
        make_event_tables(spark, {SEARCH: [yesterday_event, {"user_id": "wrong"}]}),
        store,
    )
    today = DateRange(NOON.date(), NOON.date())
    estimates.write_daily_user_sketches(
        make_event_tables(spark, {SEARCH: [{"user_id": "a"}, {"user_id": "b"}]}),
        store,
        today,
    )
    assert (
        estimates.estimate_active_users(
            store.read(estimates.DAILY_USER_SKETCHES_TABLE),
            DateRange(date(2025, 1, 1), NOON.date()),
        )
        == 2
    )


def test_time_to_play_quantiles_are_within_rank_error_bound(spark, folder):
    groups = connect_duckdb(folder).sql(
        f"""select (surface, row_id, position), list(conversion_latency_sec order by conversion_latency_sec)
        from {tile_browse_pairs()} where conversion_latency_sec != 0 group by surface, row_id, position"""
    )
    latencies_by_slot = dict(groups.fetchall())
    result = collect_sorted_rows(queries.approx_time_to_play_quantiles(spark, folder))
    assert {row[:3]: row[3] for row in result} == {
        slot: len(values) for slot, values in latencies_by_slot.items()
    }
    for row in result:
        values = latencies_by_slot[row[:3]]
        for q, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = math.floor((q - 0.01) * len(values))
            max_rank = math.ceil((q + 0.01) * len(values))
            assert estimate in values[max(0, min_rank - 1) : max_rank]


def test_hot_keys_include_all_heavy_hitters_and_exclude_infrequent_keys(spark, folder):
    tiles = (
        connect_duckdb(folder)
        .sql("select session_id, user_id, content_id from tile_impression")
        .to_arrow_table()
    )
    exact_counts = Counter(
        pair for row in tiles.to_pylist() for pair in row.items() if pair[1] is not None
    )
    result = collect_sorted_rows(queries.approx_hot_publish_keys(spark, folder))
    assert {row[:2] for row in result} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(tiles)
    }
    for field, value, estimate, total in result:
        assert total == len(tiles)
        assert exact_counts[field, value] >= 0.005 * total
        assert abs(estimate - exact_counts[field, value]) <= math.ceil(0.0025 * total)


def test_removal_effects_match_brute_force_markov_chain(spark, folder):
    journeys = connect_duckdb(folder).sql(
        f"""select list(channel order by occurred_at, channel), first_play is not null
        from (select user_id, occurred_at, occurred_at::date as day_date, channel from (
            select user_id, occurred_at, 'notification' as channel from notification_event
            union all select user_id, occurred_at, 'search' from search_event
            union all select user_id, occurred_at, 'browse:' || ifnull(surface, 'unknown') from browse_event)
            where columns(*) is not null)
        left join (select user_id, occurred_at::date as day_date, min(occurred_at) as first_play
            from engagement_event where {IS_PLAY} group by all) using (user_id, day_date)
        where (occurred_at > first_play) is not true group by user_id, day_date, first_play"""
    )
    paths = [
        ["start", *touches, "converted" if converted else "lost"]
        for touches, converted in journeys.fetchall()
    ]
    transition_counts = Counter(
        transition for path in paths for transition in zip(path, path[1:])
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])

    def solve_conversion_prob(removed_channel: str | None) -> float:
        probs = Counter(converted=1.0)
        for _ in range(2000):
            next_probs = Counter(converted=1.0)
            for (origin, target), count in transition_counts.items():
                next_probs[origin] += (
                    (target != removed_channel)
                    * count
                    / outgoing_counts[origin]
                    * probs[target]
                )
            probs = next_probs
        return probs["start"]

    effects = {
        channel: 1 - solve_conversion_prob(channel) / solve_conversion_prob(None)
        for channel in sorted(outgoing_counts.keys() - {"start"})
    }
    assert collect_sorted_rows(queries.multi_touch_attribution(spark, folder)) == [
        (
            channel,
            outgoing_counts[channel],
            pytest.approx(effect),
            pytest.approx(effect / sum(effects.values())),
        )
        for channel, effect in effects.items()
    ]


def test_removal_effects_match_hand_computed_values(spark):
    # Half of the journeys start at a; half of those move to b and the rest convert. With b at 50%, 5/8 convert overall.
    channel_transitions = [(None, "a", 4), (None, "b", 4), ("a", "a", 9), ("a", "b", 2)]
    terminal_transitions = [("a", True, 2), ("b", True, 3), ("b", False, 3)]
    rows = [
        (origin, target, False, count) for origin, target, count in channel_transitions
    ]
    rows += [
        (origin, None, converts, count)
        for origin, converts, count in terminal_transitions
    ]
    transitions = make_df(
        spark, "origin string, target string, converts boolean, steps bigint", rows
    )
    assert collect_sorted_rows(compute_removal_effects(transitions)) == [
        pytest.approx(("a", 13, 0.6, 0.5)),
        pytest.approx(("b", 6, 0.6, 0.5)),
    ]
    assert set(
        collect_sorted_rows(
            compute_removal_effects(transitions.filter("not converts")),
            "removal_effect",
            "credit_share",
        )
    ) == {(None, None)}


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_friction_weights_match_numpy_least_squares(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    features = ["join_time_ms", "rebuffer_sec", "rebuffer_count"]
    complete_rows_sql = f"from (select 1, {', '.join(features)}, duration_sec from stream_session) where columns(*) is not null"
    rows = np.array(connect_duckdb(data_dir).sql(complete_rows_sql).fetchall(), float)
    expected = dict(
        zip(["intercept", *features], np.linalg.lstsq(rows[:, :4], rows[:, 4])[0])
    )
    fit = queries.friction_weights_fit(spark, data_dir)
    assert collect_as_dict(fit, "term", "coefficient") == pytest.approx(expected)
    assert set(collect_sorted_rows(fit, "sessions")) == {(len(rows),)}


@pytest.mark.parametrize("count", [0, 3, 30])
def test_friction_weights_are_null_for_collinear_features(spark, count):
    rows = [
        {
            "duration_sec": n,
            "join_time_ms": n * n,
            "rebuffer_sec": 3 * n + 1,
            "rebuffer_count": n,
        }
        for n in range(count)
    ]
    assert (
        collect_sorted_rows(
            fit_weights(events(spark, SESSION, *rows)), "coefficient", "sessions"
        )
        == [(None, count)] * 4
    )


@pytest.mark.parametrize("dependent", [False, True])
def test_friction_weights_are_exact_near_bigint_limits(spark, dependent):
    rows = []
    for n in range(40):
        join_ms = (-1) ** n * (2**63 - 1 - n**3)
        rebuffer_sec = 2**62 + n * n
        rebuffer_count = rebuffer_sec - 7 if dependent else n
        rows.append(
            {
                "duration_sec": join_ms,
                "join_time_ms": join_ms,
                "rebuffer_sec": rebuffer_sec,
                "rebuffer_count": rebuffer_count,
            }
        )
    expected = {
        "intercept": 0,
        "join_time_ms": 1,
        "rebuffer_sec": 0,
        "rebuffer_count": 0,
    }
    coefficients = collect_as_dict(
        fit_weights(events(spark, SESSION, *rows)), "term", "coefficient"
    )
    assert coefficients == (dict.fromkeys(expected) if dependent else expected)
