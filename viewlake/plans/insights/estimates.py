"""Approximate aggregates that use mergeable sketches to avoid the full shuffle required for exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.events import KINDS, fill_unknown
from viewlake.functions.times import DateRange
from viewlake.operators.frames import union_by_name
from viewlake.operators.quantiles import approximate_quantiles
from viewlake.plans.ingest.publish import KEY_FIELDS
from viewlake.plans.kpis.discovery import SLOT_KEY, day_date, tiles_with_surface
from viewlake.sources.dataset import Tables
from viewlake.sources.store import Store

DAILY_USER_SKETCHES_TABLE = "daily_user_sketches"
ACTIVE_USER_WINDOW_DAYS = (1, 7, 30)
# 2^14 registers: at most 16 KB a day, with a standard error of 0.8%.
SKETCH_BITS = 14

# Minimum share of rows for a hot key. With this many counters, the count error is below 0.1% of the total rows.
HOT_KEY_SHARE = 0.0075
HOT_KEY_COUNTERS = 4000

TIME_TO_PLAY_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}


def write_daily_user_sketches(
    tables: Tables, summary_store: Store, period: DateRange | None = None
) -> None:
    """Write one HyperLogLog sketch of active users per day, overwriting all days or only those in ``period``."""
    events = union_by_name(
        tables[kind.table].select("user_id", "occurred_at") for kind in KINDS
    ).dropna()
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)
    events_by_day = (events.filter(period.covers()) if period else events).groupBy(
        day_date()
    )
    daily_sketches = events_by_day.agg(
        F.count("*").alias("events"), sketch.alias("users")
    )
    with summary_store.transaction() as txn:
        if period and DAILY_USER_SKETCHES_TABLE in txn:
            unchanged_sketches = txn[DAILY_USER_SKETCHES_TABLE].filter(
                ~F.col("day_date").between(period.start, period.end)
            )
            daily_sketches = daily_sketches.unionByName(unchanged_sketches)
        txn.overwrite(DAILY_USER_SKETCHES_TABLE, daily_sketches)


def estimate_active_users(daily_sketches: DataFrame, period: DateRange) -> int:
    """Estimate the distinct user count for a date range by merging the stored daily sketches."""
    period_sketches = daily_sketches.filter(
        F.col("day_date").between(period.start, period.end)
    )
    return period_sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[
        0
    ]


def estimate_rolling_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Return each stored day's event count and estimated users per trailing window in `ACTIVE_USER_WINDOW_DAYS`."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("users")))
        ).alias(f"users_{days}d")
        for days in ACTIVE_USER_WINDOW_DAYS
    ]
    return (
        daily_sketches.withColumn(
            "age",
            F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_USER_WINDOW_DAYS) - 1))),
        )
        .groupBy(F.date_add("day_date", age).alias("day_date"))
        .agg(F.sum(F.when(age == 0, F.col("events"))).alias("events"), *estimates)
        .filter(F.col("events").isNotNull())
    )


def estimate_time_to_play_quantiles(tiles: DataFrame, browses: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of non-zero click-to-play latencies per surface and slot."""
    enriched_tiles = tiles_with_surface(
        tiles.filter(F.col("conversion_latency_sec") != 0), browses
    )
    labelled_tiles = enriched_tiles.withColumn("surface", fill_unknown("surface"))
    return approximate_quantiles(
        labelled_tiles,
        ["surface", *SLOT_KEY],
        "conversion_latency_sec",
        "pairs",
        TIME_TO_PLAY_QUANTILES,
        "samples",
    )


def find_hot_publish_keys(events: DataFrame) -> DataFrame:
    """Find the hot keys for each candidate message key field, in a single scan that shuffles only sketches."""
    # Request one more item than the maximum number of hot keys, because null can occupy a top-k entry.
    top_k = int(1 / HOT_KEY_SHARE) + 2
    sketches_sql = ", ".join(
        f"'{field}', approx_top_k({field}, {top_k}, {HOT_KEY_COUNTERS})"
        for field in KEY_FIELDS
    )
    return (
        events.selectExpr("count(*) as total_rows", f"map({sketches_sql}) as heaviest")
        .selectExpr("total_rows", "explode(heaviest) as (key_field, entries)")
        .selectExpr(
            "key_field", "inline(entries) as (key_value, estimated_rows)", "total_rows"
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") >= HOT_KEY_SHARE * F.col("total_rows"))
        )
    )
