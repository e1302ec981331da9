"""Scorecards per search text, campaign, plan and title. Unlike the KPI funnels, each event counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.events import is_play
from viewlake.functions.measures import alias_columns, rate, total, totals
from viewlake.functions.times import MINUTE, utc_month
from viewlake.operators.frames import union_by_name
from viewlake.operators.intervals import TimeWindow, flag_events_in_window
from viewlake.operators.joins import lookup_join
from viewlake.operators.quantiles import aggregate_with_median
from viewlake.plans.kpis.discovery import funnel_counts
from viewlake.plans.kpis.notifications import PLAY_WINDOW, filter_play_actions

_USER_AND_TITLE = ["user_id", "content_id"]


def search_to_play(searches: DataFrame, engagements: DataFrame) -> DataFrame:
    """Aggregate zero-result searches, clicks and plays per trimmed, lowercased search text.

    A search counts as played if the user plays the clicked title within a minute of searching.
    """
    searches = searches.selectExpr(
        "*", "lower(trim(query)) as search_text", "clicked_content_id as content_id"
    )
    plays = engagements.filter(is_play())
    flagged = flag_events_in_window(
        searches, plays, _USER_AND_TITLE, TimeWindow(after=MINUTE), "played"
    )
    counts = {
        "searches": F.count("*"),
        "zero_results": F.count_if(F.col("results_returned") == 0),
        "clicks": F.count("clicked_content_id"),
        "played": F.count_if("played"),
    }
    search_metrics = aggregate_with_median(
        flagged, ["search_text"], F.col("latency_ms"), "median_latency_ms", counts
    )
    user_counts = searches.groupBy("search_text").agg(
        F.count_distinct("user_id").alias("users")
    )
    return lookup_join(
        search_metrics, user_counts, ["search_text"], match_nulls=True
    ).select(
        "search_text",
        "searches",
        "users",
        "zero_results",
        "clicks",
        "played",
        "median_latency_ms",
    )


def campaign_conversion(notifications: DataFrame, engagements: DataFrame) -> DataFrame:
    """Count notifications followed by a play within 24 hours, per campaign and channel.

    ``played`` covers plays of any title; ``played_target`` covers only the targeted title.
    """
    plays = filter_play_actions(engagements)
    sent = notifications.withColumnRenamed("content_targeted_id", "content_id")
    sent = flag_events_in_window(sent, plays, ["user_id"], PLAY_WINDOW, "played")
    sent = flag_events_in_window(
        sent, plays, _USER_AND_TITLE, PLAY_WINDOW, "played_target"
    )
    return (
        sent.groupBy("campaign_id", "channel")
        .agg(
            F.count("*").alias("sent"),
            F.count("opened_ts").alias("opened"),
            F.count_if("cta_clicked").alias("cta_clicks"),
            F.count_if("played").alias("played"),
            F.count_if("played_target").alias("played_target"),
        )
        .withColumn("play_rate", rate("played", "sent"))
    )


def checkout_revenue(commerce: DataFrame) -> DataFrame:
    """Compute the monthly checkout funnel and revenue net of refunds, per plan and currency."""
    step = F.col("flow_step")
    is_attempt = step == "payment_attempt"
    is_success = step == "success"
    is_refund = step == "refund"
    return commerce.groupBy(
        utc_month("occurred_at").alias("month"), "plan_type", "currency"
    ).agg(
        F.count_if(step == "view_pricing").alias("pricing_views"),
        F.count_if(step == "start_checkout").alias("checkouts"),
        F.count_if(is_attempt).alias("payment_attempts"),
        F.count_if(is_attempt & F.col("failure_reason").isNotNull()).alias(
            "failed_attempts"
        ),
        F.count_if(is_success).alias("successes"),
        F.count_if(is_refund).alias("refunds"),
        F.count_distinct(F.when(is_success, F.col("user_id"))).alias("paying_users"),
        (total("amount_cents", is_success) - total("amount_cents", is_refund)).alias(
            "net_cents"
        ),
    )


def title_performance(
    tiles: DataFrame, searches: DataFrame, engagements: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute impression, search, play and watch-time metrics per title, aggregating each table before the union."""
    reach = F.count_distinct("user_id").alias("users_reached")
    watch_time = F.sum("duration_sec").alias("watch_seconds")
    partial_aggregates = [
        tiles.groupBy("content_id").agg(*alias_columns(funnel_counts(F.lit(1))), reach),
        searches.groupBy(F.col("clicked_content_id").alias("content_id")).agg(
            F.count("*").alias("search_clicks")
        ),
        engagements.groupBy("content_id").agg(F.count_if(is_play()).alias("plays")),
        sessions.groupBy("content_id").agg(F.count("*").alias("sessions"), watch_time),
    ]
    return (
        union_by_name(partial_aggregates)
        .filter(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(
            *totals("impressions", "users_reached", "clicks", "conversions"),
            *totals("search_clicks", "plays", "sessions", "watch_seconds"),
        )
        .withColumn("ctr", rate("clicks", "impressions"))
    )
