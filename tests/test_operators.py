"""Compare operators with brute-force results on small random datasets with nulls, ties and a hot key."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_as_dict, collect_sorted_rows
from viewlake.operators.components import connected_components
from viewlake.operators.intervals import (
    IntervalJoinSpec,
    TimeWindow,
    flag_events_in_window,
    weighted_interval_join,
)
from viewlake.operators.latest import get_latest_records
from viewlake.operators.nearest import with_nearest_event
from viewlake.operators.numbering import with_row_number
from viewlake.operators.quantiles import aggregate_with_median, approximate_quantiles

SCHEMA = (
    "event_id string, key string, occurred_at timestamp, label string, amount bigint"
)
MINUTE = timedelta(minutes=1)
STRICTLY_AFTER = TimeWindow(-timedelta(microseconds=1), MINUTE)
TIME_BOUNDS = [
    TimeWindow(before=MINUTE),
    TimeWindow(after=MINUTE),
    TimeWindow.around(2 * MINUTE),
    STRICTLY_AFTER,
]


def random_events(seed: int, count: int = 250) -> list[dict]:
    rng = random.Random(seed)

    def random_timestamp():
        return at(30 * rng.randint(-40, 40), microseconds=rng.choice([-1, 0, 0, 1]))

    return [
        {
            "event_id": f"e{index:04d}",
            "key": rng.choice(
                ["hot"] * 6 + ["a", "b", "c", "d", "e", "f", "g", "h", None]
            ),
            "occurred_at": None if rng.random() < 0.05 else random_timestamp(),
            "label": rng.choice(["x", "y", None]),
            "amount": rng.randint(1, 5),
        }
        for index in range(count)
    ]


def find_events_in_range(
    row: dict, events: list[dict], window: TimeWindow
) -> list[dict]:
    if row["key"] is None or row["occurred_at"] is None:
        return []
    candidates = (
        event for event in events if event["key"] == row["key"] and event["occurred_at"]
    )
    return [
        event
        for event in candidates
        if -window.before <= event["occurred_at"] - row["occurred_at"] <= window.after
    ]


@pytest.mark.parametrize("reach", TIME_BOUNDS)
@pytest.mark.parametrize("as_of", [None, "amount"])
def test_flag_events_in_window(spark, reach, as_of):
    rows = random_events(1)
    events = random_events(2, 120)
    input_dfs = make_df(spark, SCHEMA, rows), make_df(spark, SCHEMA, events)
    flagged_df = flag_events_in_window(*input_dfs, ["key"], reach, "found", as_of)
    assert collect_as_dict(flagged_df, "event_id", "found") == {
        row["event_id"]: any(
            not as_of or event[as_of] <= row[as_of]
            for event in find_events_in_range(row, events, reach)
        )
        for row in rows
    }


@pytest.mark.parametrize("reach", TIME_BOUNDS[1:3])
@pytest.mark.parametrize(
    "quiet_limit", [0, 20, 1000], ids=["all summed", "mixed", "all direct"]
)
def test_weighted_interval_join_counts_every_pair(spark, reach, quiet_limit):
    rows, events = random_events(3), random_events(4)
    join_spec = IntervalJoinSpec(
        make_df(spark, SCHEMA, events), reach, "pairs", by=["label"], sums=["amount"]
    )
    left_df = make_df(spark, SCHEMA, rows).drop("label", "amount")
    joined_df = weighted_interval_join(
        left_df, ["key"], join_spec, quiet_limit=quiet_limit
    )
    expected = set()
    for row in rows:
        amounts_by_label = defaultdict(list)
        for event in find_events_in_range(row, events, reach):
            amounts_by_label[event["label"]].append(event["amount"])
        matches = {
            (row["event_id"], label, len(amounts), sum(amounts))
            for label, amounts in amounts_by_label.items()
        }
        expected |= matches or {(row["event_id"], None, None, None)}
    assert (
        set(
            collect_sorted_rows(
                joined_df.groupBy("event_id", "label").sum("pairs", "amount")
            )
        )
        == expected
    )
    assert joined_df.filter("pairs is null").count() == sum(
        pairs is None for _, _, pairs, _ in expected
    )


def test_chained_join_results_are_unchanged_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    left_df, first_df, second_df = (
        make_df(spark, SCHEMA, random_events(seed)) for seed in (11, 12, 13)
    )
    join_specs = IntervalJoinSpec(
        first_df, TIME_BOUNDS[0], "firsts", by=["label"]
    ), IntervalJoinSpec(second_df, TIME_BOUNDS[2], "seconds")

    def count_triples(quiet_limit: int) -> list[tuple]:
        joined_df = weighted_interval_join(
            left_df.drop("label"), ["key"], *join_specs, quiet_limit=quiet_limit
        )
        return collect_sorted_rows(
            joined_df.groupBy("event_id", "label").agg(
                F.expr("sum(ifnull(firsts, 1) * ifnull(seconds, 1))")
            )
        )

    monkeypatch.setattr("viewlake.operators.joins.BROADCAST_HASH_LIMIT", 0)
    assert count_triples(quiet_limit=15) == count_triples(quiet_limit=1000)


@pytest.mark.parametrize(
    "quiet_limit", [0, 20, 1000], ids=["all busy", "mixed", "all quiet"]
)
def test_nearest_event_breaks_ties_by_earliest_time_then_lowest_id(spark, quiet_limit):
    rows, events = random_events(5), random_events(6)

    def find_nearest_id(row):
        def sort_key(event):
            return (
                abs(event["occurred_at"] - row["occurred_at"]),
                event["occurred_at"],
                event["event_id"],
            )

        return min(
            find_events_in_range(row, events, TimeWindow.around(MINUTE)),
            key=sort_key,
            default={},
        ).get("event_id")

    events_df = make_df(spark, SCHEMA, events).withColumn("partner", F.col("event_id"))
    joined_df = with_nearest_event(
        make_df(spark, SCHEMA, rows), events_df, ["key"], MINUTE, "partner", quiet_limit
    )
    assert collect_as_dict(joined_df, "event_id", "partner") == {
        row["event_id"]: find_nearest_id(row) for row in rows
    }


@pytest.mark.parametrize("keys", [["key"], ["key", "label"], []])
@pytest.mark.parametrize(
    "hot_rows", [0, 40, 10_000], ids=["all hot", "mixed", "none hot"]
)
def test_with_row_number_matches_window_function(spark, keys, hot_rows):
    df = make_df(spark, SCHEMA, random_events(7, 600))
    order_by = [F.asc_nulls_last("occurred_at"), "event_id"]
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert collect_sorted_rows(
            with_row_number(df, keys, order_by, "number", hot_rows)
        ) == collect_sorted_rows(expected_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 0, "tied"),
        ("a", 2, 1, None),
        ("a", 2, 1, None),
        (None, 1, 0, "x"),
    ]
    versions_df = make_df(spark, "key string, load int, offset int, value string", rows)
    assert collect_sorted_rows(
        get_latest_records(versions_df, ["key"], ["load", "offset"])
    ) == [("a", 2, 1, None), (None, 1, 0, "x")]


def random_weighted_values(
    seed: int, count: int, heaviest: int
) -> tuple[list[tuple], dict]:
    rng = random.Random(seed)
    rows = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(40)]),
            rng.choice([None, rng.randint(-50, 5000)]),
            weight,
        )
        for weight in rng.choices([1, 1, 1, 2, 3, heaviest], k=count)
    ]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += [] if value is None else [value] * weight
    return rows, {key: sorted(values) for key, values in values_by_key.items()}


def test_weighted_median_is_exact(spark):
    rows, values_by_key = random_weighted_values(8, 500, heaviest=4)
    df = make_df(spark, "key int, value bigint, weight bigint", rows)
    medians_df = aggregate_with_median(
        df, ["key"], F.col("value"), "median", {"rows": F.count("*")}, "weight"
    )
    expected = {
        key: statistics.median(values) if values else None
        for key, values in values_by_key.items()
    }
    assert collect_as_dict(medians_df, "key", "median") == expected
    assert collect_as_dict(medians_df, "key", "rows") == Counter(
        key for key, _, _ in rows
    )


def test_approximate_quantiles_have_rank_error_within_one_percent(spark):
    rows, values_by_key = random_weighted_values(9, 30_000, heaviest=77)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    df = make_df(spark, "key int, value bigint, weight bigint", rows)
    result_rows = collect_sorted_rows(
        approximate_quantiles(df, ["key"], "value", "weight", quantiles, "samples")
    )
    assert {key for key, *_ in result_rows} == set(values_by_key)
    for key, samples, *estimates in result_rows:
        values = values_by_key[key]
        assert samples == len(values)
        for q, estimate in zip(quantiles.values(), estimates):
            low = max(1, math.floor((q - 0.01) * samples))
            high = min(samples, math.ceil((q + 0.01) * samples))
            assert estimate in values[low - 1 : high]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(10)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(400, 500)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]

    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    roots_df = connected_components(make_df(spark, "a int, b int", edges))
    assert collect_as_dict(roots_df, "node", "root") == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
