"""Playback concurrency metrics for capacity planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.measures import totals
from viewlake.functions.times import HOUR, to_micros

_SECOND, _HOUR = 1_000_000, to_micros(HOUR)
# Gaps with no playback start or end are exploded into hourly rows in blocks of this many hours.
_HOURS_PER_BLOCK = 10_000


def hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Return the playback count, peak concurrency, earliest peak time and seconds streamed per active UTC hour.

    A playback covers the non-empty, half-open interval ``[start_ts, end_ts)``. Concurrency is a running sum
    of start and end deltas, computed within each second, then across the seconds of each hour, then across
    hours. This limits each sort to one second's timestamps, one hour's seconds or the hourly aggregates.
    """
    boundaries = sessions.filter("end_ts > start_ts").selectExpr(
        "stack(2, unix_micros(start_ts), 1, unix_micros(end_ts), -1) as (at, change)"
    )
    offset_in_hour = F.pmod("at", _HOUR)
    deltas = boundaries.groupBy("at").agg(
        F.sum("change").alias("change"),
        F.sum(
            F.when(
                (F.col("change") > 0) | (offset_in_hour == 0), F.col("change")
            ).otherwise(0)
        ).alias("joined"),
    )
    streamed_micros_delta = F.col("change").cast("decimal(19, 0)") * (
        _HOUR - offset_in_hour
    ).cast("decimal(10, 0)")
    deltas = deltas.withColumns(
        {
            "streamed": streamed_micros_delta,
            "rise": F.col("change"),
            "peak_at": F.col("at"),
        }
    )
    hourly = _roll_up_deltas(
        _roll_up_deltas(deltas.withColumn("first", F.col("at")), _SECOND), _HOUR
    )

    time_window = Window.orderBy("at")
    hourly = hourly.withColumns(
        {
            "running": _exclusive_running_sum(time_window),
            "next": F.lead("at").over(time_window),
        }
    )
    # Concurrency carries over from the previous hour until the first start or end, so it can peak at the hour's start.
    peaks_at_hour_start = "first > at and rise <= 0"
    hours_with_events = hourly.filter("running + joined > 0").selectExpr(
        "at",
        "running + joined as playbacks",
        f"running + if({peaks_at_hour_start}, 0, rise) as peak_playbacks",
        f"if({peaks_at_hour_start}, at, peak_at) as peak_at",
        f"double(cast(running as decimal(19, 0)) * {_HOUR} + streamed) / {_SECOND} as streamed_seconds",
    )
    block_micros = _HOURS_PER_BLOCK * _HOUR
    gap_hours = (
        hourly.filter(f"running + change > 0 and next > at + {_HOUR}")
        .selectExpr(
            "running + change level",
            "next",
            f"explode(sequence(at + {_HOUR}, next - 1, {block_micros})) block",
        )
        .selectExpr(
            "level",
            f"explode(sequence(block, least(block + {block_micros}, next) - 1, {_HOUR})) at",
        )
        .selectExpr("at", "level", "level", "at", "level * 3600D")
    )
    result = hours_with_events.union(gap_hours).withColumns(
        {name: F.timestamp_micros(name) for name in ("at", "peak_at")}
    )
    return result.withColumnRenamed("at", "hour_start")


def _roll_up_deltas(deltas: DataFrame, bucket_micros: int) -> DataFrame:
    """Aggregate deltas into time buckets. ``rise`` is the peak concurrency relative to the start of the bucket."""
    deltas = deltas.withColumn("start", F.col("at") - F.pmod("at", bucket_micros))
    deltas = deltas.withColumn(
        "rise",
        F.col("rise")
        + _exclusive_running_sum(Window.partitionBy("start").orderBy("at")),
    )
    return deltas.groupBy(F.col("start").alias("at")).agg(
        *totals("change", "joined", "streamed"),
        F.min("first").alias("first"),
        F.max("rise").alias("rise"),
        F.max_by("peak_at", F.struct("rise", -F.col("peak_at"))).alias("peak_at"),
    )


def _exclusive_running_sum(window: Window) -> Column:
    return F.sum("change").over(window) - F.col("change")
