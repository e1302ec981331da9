"""The daily notification funnel: sent, opened, clicked, and played within 24 hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.measures import rate, total, totals
from viewlake.functions.times import DAY, MINUTE, to_micros, units_since_epoch, utc_date
from viewlake.operators.frames import union_by_name
from viewlake.operators.intervals import (
    IntervalJoinSpec,
    TimeWindow,
    flag_events_in_window,
    weighted_interval_join,
)
from viewlake.operators.quantiles import aggregate_with_median

PLAY_WINDOW = TimeWindow(after=DAY)

_LAST_MINUTE = PLAY_WINDOW.after // MINUTE
_STAGES = ("notif_sent", "notif_opened", "notif_cta_clicked")


def filter_play_actions(engagements: DataFrame) -> DataFrame:
    """Filter to play actions. Notification metrics identify plays by ``action`` only, ignoring the funnel stage."""
    return engagements.filter(F.col("action") == "play")


def notification_to_play(notifications: DataFrame, engagements: DataFrame) -> DataFrame:
    """Compute the funnel per send date, matching each notification to the user's plays in the next 24 hours.

    A notification counts once per matching play, or once if there is no match. Individual pairs are never
    materialized, because the median only needs the pair count for each whole-minute delay.
    """
    minute = units_since_epoch("occurred_at", MINUTE).alias("minute")
    plays = (
        filter_play_actions(engagements)
        .select("user_id", "occurred_at", minute)
        .dropna()
    )
    sent = notifications.select(
        "user_id",
        "occurred_at",
        minute,
        utc_date("occurred_at").alias("sent_date"),
        F.lit(1).alias("notif_sent"),
        F.col("opened_ts").isNotNull().cast("int").alias("notif_opened"),
        F.col("cta_clicked").cast("int").alias("notif_cta_clicked"),
    )
    unmatched = flag_events_in_window(
        sent, plays, ["user_id"], PLAY_WINDOW, "played"
    ).filter("not played")
    parts = [
        _match_interior_minutes(sent, plays),
        _match_boundary_minutes(sent, plays),
        unmatched.withColumn("plays", F.lit(1)),
    ]
    pairs = union_by_name(parts).withColumns(
        {stage: F.col(stage) * F.col("plays") for stage in _STAGES}
    )

    delay = F.col("minutes_apart")
    sums = {stage: total(stage) for stage in _STAGES} | {
        "plays_within_24h": total("notif_sent", delay.isNotNull())
    }
    daily = aggregate_with_median(
        pairs, ["sent_date"], delay, "median_minutes_to_play", sums, "notif_sent"
    )
    return daily.withColumns(
        {
            "open_rate": rate("notif_opened", "notif_sent"),
            "cta_rate": rate("notif_cta_clicked", "notif_sent"),
            "play_rate_from_sent": rate("plays_within_24h", "notif_sent"),
            "play_rate_from_cta": rate("plays_within_24h", "notif_cta_clicked"),
        }
    )


def _match_interior_minutes(notifications: DataFrame, plays: DataFrame) -> DataFrame:
    """Match plays in minute buckets fully inside the play window, where no timestamp comparison is needed.

    Both sides are pre-aggregated by user and minute, capping the fan-out at 1,439 matches per row.
    Partitioning by user and day limits skew from high-volume users.
    """
    day_bucket = F.floor(F.col("minute") / _LAST_MINUTE)
    play_counts = plays.groupBy("user_id", "minute").agg(F.count("*").alias("plays"))
    play_counts = play_counts.select(
        "user_id",
        day_bucket.alias("day"),
        F.col("minute").alias("play_minute"),
        "plays",
    )
    notification_counts = notifications.groupBy("user_id", "minute", "sent_date").agg(
        *totals(*_STAGES)
    )
    notification_counts = notification_counts.withColumn(
        "day", F.explode(F.array(day_bucket, day_bucket + 1))
    )
    # Use a fixed partition count: sizing by input would give too few partitions for a join that fans out.
    num_partitions = int(
        notifications.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        notification_counts.repartition(num_partitions, "user_id", "day")
        .join(
            play_counts.repartition(num_partitions, "user_id", "day").hint("merge"),
            ["user_id", "day"],
        )
        .withColumn("minutes_apart", F.expr("play_minute - minute"))
        .filter(F.col("minutes_apart").between(1, _LAST_MINUTE - 1))
    )


def _match_boundary_minutes(notifications: DataFrame, plays: DataFrame) -> DataFrame:
    """Match plays in the first and last minute buckets of the play window using exact timestamps.

    Shifting a play back by one day minus one minute turns "at most a day after the notification" into
    "at most a minute after it", so a single interval join handles both boundaries.
    """
    shifted_ts = f"timestamp_micros(unix_micros(occurred_at) - {to_micros(PLAY_WINDOW.after - MINUTE)})"
    boundary_plays = plays.selectExpr(
        "user_id",
        f"""stack(2, 0, minute, occurred_at, {_LAST_MINUTE}, minute - {_LAST_MINUTE}, {shifted_ts})
            as (minutes_apart, minute, occurred_at)""",
    )
    join_keys = ["user_id", "minute"]
    window = TimeWindow(after=MINUTE)
    joined = weighted_interval_join(
        notifications,
        join_keys,
        IntervalJoinSpec(boundary_plays, window, "plays", by=["minutes_apart"]),
    )
    return joined.filter(F.col("plays").isNotNull())
