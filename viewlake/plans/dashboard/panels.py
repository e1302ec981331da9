"""Dashboard panel queries over KPI tables that are already filtered to the selected date range.

Means are unweighted averages over the KPI rows. Summaries cover the full date range, not just the
rows in an extract. Every sort uses the row key as a final tiebreaker, so limits are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.measures import round_score, totals
from viewlake.operators.frames import union_by_name
from viewlake.operators.quantiles import aggregate_with_median
from viewlake.plans.kpis.discovery import FUNNEL_COUNTS, SLOT_KEY

FUNNEL_EXTRACT_ROWS = 20_000
TOP_SLOTS = 30
TOP_SLOT_MIN_IMPRESSIONS = 50
SCORECARD_SLOTS = 50

# Maps each metric column to its series label in the conversion trend chart.
TREND_METRICS = {
    "cvr": "CVR (unadjusted)",
    "cvr_adj_friction": "CVR (friction-adjusted)",
}


def funnel_extract(funnel: DataFrame, limit: int = FUNNEL_EXTRACT_ROWS) -> DataFrame:
    """Return the most recent rows of the hourly funnel."""
    return funnel.orderBy(F.desc("hr"), *_slot_order(), "surface_missing").limit(limit)


def build_daily_extract(
    daily_kpis: DataFrame, *rate_cols: str, limit: int | None = None
) -> DataFrame:
    """Sort daily surface and slot KPIs by date and then ``rate_cols``, descending, with an optional row limit."""
    ordered = daily_kpis.orderBy(
        F.desc("day_date"), *map(F.desc_nulls_first, rate_cols), *_slot_order()
    )
    return ordered if limit is None else ordered.limit(limit)


def funnel_summary(funnel: DataFrame) -> DataFrame:
    """Return totals, mean rates, the median of hourly median times to play, and the top surface for each rate."""
    median_col = "median_time_to_play_sec"
    overall_cols = [*FUNNEL_COUNTS, "avg_ctr", "avg_cvr", median_col]
    rollup_df = funnel.rollup("surface").agg(
        *totals(*FUNNEL_COUNTS), *_means(avg_ctr="ctr", avg_cvr="cvr_click_to_play")
    )
    rollup_df = union_by_name(
        [
            rollup_df,
            aggregate_with_median(funnel, [], F.col(median_col), median_col, {}),
        ]
    )

    def get_top_surface(rate_col: str) -> Column:
        sort_key = F.struct(-round_score(F.col(rate_col), 9), "surface")
        return F.min_by(
            "surface",
            F.when(
                F.col("surface").isNotNull() & F.col(rate_col).isNotNull(), sort_key
            ),
        )

    return rollup_df.agg(
        *(
            F.max(F.when(F.col("surface").isNull(), F.col(name))).alias(name)
            for name in overall_cols
        ),
        get_top_surface("avg_ctr").alias("top_ctr_surface"),
        get_top_surface("avg_cvr").alias("top_cvr_surface"),
    ).fillna(0, subset=list(FUNNEL_COUNTS))


def top_slots(funnel: DataFrame, limit: int = TOP_SLOTS) -> DataFrame:
    """Return the highest-converting slots with more than `TOP_SLOT_MIN_IMPRESSIONS` impressions."""
    sort_cols = [
        round_score(F.col(rate_col), 9).desc_nulls_first()
        for rate_col in ("avg_cvr", "avg_ctr")
    ]
    label_expr = "surface || ' - ' || row_id || '/' || position as slot"
    return (
        funnel.groupBy("surface", *SLOT_KEY)
        .agg(
            F.expr(label_expr),
            *_means(avg_ctr="ctr", avg_cvr="cvr_click_to_play"),
            *totals("impressions"),
        )
        .filter(F.col("impressions") > TOP_SLOT_MIN_IMPRESSIONS)
        .orderBy(*sort_cols, *_slot_order())
        .limit(limit)
    )


def summarize_top_slots(slots: DataFrame) -> DataFrame:
    """Return the slot count, total impressions and mean rates for the output of `top_slots`."""
    return slots.agg(
        F.count("*").alias("slots"),
        *totals("impressions"),
        *_means(avg_ctr="avg_ctr", avg_cvr="avg_cvr"),
    )


def decay_summary(decay: DataFrame) -> DataFrame:
    """Return summary metrics for the exposure decay curve."""
    max_exposures = F.max("exposure_seq").alias("max_exposures")
    return decay.agg(
        *_means(avg_conv_rate="conv_rate"),
        max_exposures,
        *totals("impressions", "conversions"),
    )


def slot_scorecard(slot_quality: DataFrame, limit: int = SCORECARD_SLOTS) -> DataFrame:
    """Return the top-ranked slots with row numbers, labels, and the mean score and rates across those slots."""
    sort_cols = ["quality_rank", *_slot_order(), "surface_missing"]
    # These unpartitioned windows run after the limit, so their input is bounded.
    window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean_cols = {
        "mean_score": "slot_quality_score",
        "mean_ctr": "ctr",
        "mean_cvr": "cvr",
    }
    top_ranked = slot_quality.orderBy(*sort_cols).limit(limit)
    return top_ranked.select(
        F.row_number().over(Window.orderBy(*sort_cols)).cast("long").alias("place"),
        F.expr("surface || ' - Row ' || row_id || ' / Pos ' || position as slot"),
        "*",
        *(F.avg(column).over(window).alias(name) for name, column in mean_cols.items()),
    )


def micro_by_surface(micro_intent: DataFrame) -> DataFrame:
    """Return the mean dwell time, preview watch time, CTR and CVR per surface."""
    return micro_intent.groupBy("surface").agg(
        *_means(
            avg_dwell_ms="avg_dwell_ms", avg_preview_watch_ms="avg_preview_watch_ms"
        ),
        *_means(avg_ctr="ctr", avg_cvr="cvr_click_to_play"),
    )


def time_to_value_summary(daily: DataFrame) -> DataFrame:
    """Return time-to-value totals and means, counting each user once per day."""
    return daily.agg(
        *totals("touched_users", "users_with_play"),
        *_means(
            avg_touch_to_play_rate="same_day_touch_to_play_rate",
            avg_minutes_to_value="avg_minutes_to_value",
        ),
    )


def cvr_trend(adjusted_cvr: DataFrame) -> DataFrame:
    """Return unadjusted and friction-adjusted conversion rates, with one row per day and metric."""
    daily = adjusted_cvr.groupBy("day_date").agg(
        *(F.avg(column).alias(column) for column in TREND_METRICS)
    )
    series = [F.col(column).alias(label) for column, label in TREND_METRICS.items()]
    return daily.unpivot("day_date", series, "metric", "rate")


def friction_trend(adjusted_cvr: DataFrame) -> DataFrame:
    """Return the daily mean friction score, along with its min, mean and max over the date range."""
    daily = adjusted_cvr.groupBy("day_date").agg(
        *_means(avg_friction_score="avg_friction_score")
    )
    all_days = Window.partitionBy()
    agg_fns = {"range_min": F.min, "range_mean": F.avg, "range_max": F.max}
    return daily.withColumns(
        {
            name: agg_fn("avg_friction_score").over(all_days)
            for name, agg_fn in agg_fns.items()
        }
    )


def surface_breakdown(adjusted_cvr: DataFrame) -> DataFrame:
    """Return friction, both conversion rates and impressions per surface, sorted by adjusted CVR descending."""
    means = _means(
        avg_friction_score="avg_friction_score",
        cvr="cvr",
        cvr_adj_friction="cvr_adj_friction",
    )
    per_surface = adjusted_cvr.groupBy("surface").agg(*means, *totals("impressions"))
    return per_surface.orderBy(F.desc("cvr_adj_friction"), "surface")


def experience_summary(adjusted_cvr: DataFrame) -> DataFrame:
    """Average the daily `cvr_trend` and per-surface `surface_breakdown` metrics in a single pass."""
    means = _means(
        cvr="cvr", adjusted="cvr_adj_friction", friction="avg_friction_score"
    )
    group_means = adjusted_cvr.groupingSets(
        [["day_date"], ["surface"]], "day_date", "surface"
    ).agg(*means)
    return group_means.selectExpr(
        "avg(cvr) filter (where surface is null) as avg_cvr_over_days",
        "avg(adjusted) filter (where surface is null) as avg_cvr_adj_over_days",
        "avg(adjusted) filter (where surface is not null) as avg_cvr_adj_over_surfaces",
        "avg(friction) filter (where surface is not null) as avg_friction_over_surfaces",
    )


def _means(**columns: str) -> list[Column]:
    return [F.avg(column).alias(name) for name, column in columns.items()]


def _slot_order() -> list[Column]:
    return [F.asc_nulls_last(column) for column in ("surface", *SLOT_KEY)]
