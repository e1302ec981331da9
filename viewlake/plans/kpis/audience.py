"""Audience KPIs: play source mix, time from first touch to first play, and renewal cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.events import (
    BROWSE,
    ENGAGEMENT,
    NOTIFICATION,
    SEARCH,
    SIGN_UP_STEPS,
    TILE,
    is_play,
    fill_unknown,
)
from viewlake.functions.measures import percent, rate
from viewlake.functions.times import DateRange, count_minute_boundaries, utc_month
from viewlake.operators.frames import union_by_name
from viewlake.plans.kpis.discovery import day_date
from viewlake.sources.dataset import Tables

TOUCH_KINDS = (BROWSE, SEARCH, TILE, NOTIFICATION)


def play_source_mix(attributed: DataFrame) -> DataFrame:
    """Count daily plays by source, with each source's percentage of the daily total."""
    daily = (
        attributed.filter(is_play())
        .groupBy(day_date(), fill_unknown("play_source"))
        .agg(F.count("*").alias("plays"))
    )
    return daily.withColumn(
        "pct_share",
        percent("plays", F.sum("plays").over(Window.partitionBy("day_date"))),
    )


def time_to_value(tables: Tables, period: DateRange | None = None) -> DataFrame:
    """Compute the same-day touch-to-play rate and the mean minutes from first touch to first play, per day.

    The duration is negative if the play precedes the touch. Touches with a null ``user_id`` count as one
    user per day with no plays. Touches and plays are unioned and aggregated together to avoid a join.
    """
    touches = [
        tables[kind.table].selectExpr("user_id", "occurred_at", "true as is_touch")
        for kind in TOUCH_KINDS
    ]
    plays = tables[ENGAGEMENT.table].filter(is_play() & F.col("user_id").isNotNull())
    events = union_by_name(
        [*touches, plays.selectExpr("user_id", "occurred_at", "false as is_touch")]
    )
    if period:
        events = events.filter(period.covers())

    minutes_to_play = count_minute_boundaries("first_touch", "first_play")
    touched_users = F.count("*")
    users_with_play = F.count("first_play")
    return (
        events.groupBy("user_id", day_date())
        .agg(
            F.bool_or("is_touch").alias("was_touched"),
            F.expr("min(if(is_touch, occurred_at, null)) as first_touch"),
            F.expr("min(if(is_touch, null, occurred_at)) as first_play"),
        )
        .filter("was_touched")
        .groupBy("day_date")
        .agg(
            touched_users.alias("touched_users"),
            users_with_play.alias("users_with_play"),
            rate(F.sum(minutes_to_play), users_with_play, digits=2).alias(
                "avg_minutes_to_value"
            ),
            rate(users_with_play, touched_users).alias("same_day_touch_to_play_rate"),
        )
    )


def renewal_cohort(
    commerce: DataFrame, sign_up_steps: Sequence[str] = SIGN_UP_STEPS
) -> DataFrame:
    """Count users with any billing event and users who renewed, by first sign-up month and months since sign-up."""
    user_months = (
        commerce.dropna(subset=["user_id", "occurred_at"])
        .groupBy("user_id", utc_month("occurred_at").alias("month"))
        .agg(
            F.bool_or(F.col("flow_step").isin(*sign_up_steps)).alias("signed_up"),
            F.bool_or("renewal_flag").alias("renewed"),
        )
    )
    # There is one row per user and month, so window partitions stay small even for high-volume users.
    cohort_month = F.min(F.when(F.col("signed_up"), F.col("month"))).over(
        Window.partitionBy("user_id")
    )
    months_since = "bigint((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)) as month_num"
    return (
        user_months.withColumn("cohort_month", cohort_month)
        .filter("month >= cohort_month")
        .groupBy("cohort_month", F.expr(months_since))
        .agg(
            F.count("*").alias("cohort_size_or_obs"),
            F.count_if("renewed").alias("renewals"),
        )
        .withColumn("renewal_rate", rate("renewals", "cohort_size_or_obs"))
    )
