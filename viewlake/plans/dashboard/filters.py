"""Dashboard date presets, the country filter, and the headline metrics they apply to."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.events import ENGAGEMENT, SESSION, UNKNOWN, is_play
from viewlake.functions.measures import percent_change, totals
from viewlake.functions.times import DateRange, utc_date
from viewlake.operators.frames import labels, union_by_name
from viewlake.plans.gold.star import FACTS
from viewlake.sources.dataset import Tables

# SQL expressions for each preset's start and end dates, relative to the dataset's date range.
PRESETS = {
    "last_7_days": ("max_date - 7", "max_date"),
    "last_30_days": ("max_date - 30", "max_date"),
    "last_90_days": ("max_date - 90", "max_date"),
    "this_month": ("trunc(max_date, 'month')", "max_date"),
    "last_month": (
        "add_months(trunc(max_date, 'month'), -1)",
        "trunc(max_date, 'month') - 1",
    ),
    "custom": ("greatest(min_date, max_date - 30)", "max_date"),
}

_COUNTS = ("sessions", "prior_sessions", "plays", "prior_plays")


def date_ranges(tables: Tables, run_date: date) -> DataFrame:
    """Return each preset's date range and prior period, along with the dataset's min and max dates.

    If the dataset is empty, its bounds default to ``run_date`` minus 30 days and ``run_date``.
    """
    timestamps = union_by_name(
        tables[fact.kind.table].select("occurred_at") for fact in FACTS.values()
    )
    bounds = timestamps.agg(
        F.coalesce(
            utc_date(F.min("occurred_at")), F.date_sub(F.lit(run_date), 30)
        ).alias("min_date"),
        F.coalesce(utc_date(F.max("occurred_at")), F.lit(run_date)).alias("max_date"),
    )
    stack_args = ", ".join(
        f"'{name}', {start}, {end}" for name, (start, end) in PRESETS.items()
    )
    return bounds.selectExpr(
        f"stack({len(PRESETS)}, {stack_args}) as (preset, start_date, end_date)", "*"
    ).selectExpr(
        "preset",
        "min_date",
        "max_date",
        "start_date",
        "end_date",
        "start_date - 1 - datediff(end_date, start_date) as prior_start",
        "start_date - 1 as prior_end",
    )


def resolve_preset(tables: Tables, preset: str, run_date: date) -> DateRange:
    if preset not in PRESETS:
        raise ValueError(f"The preset must be one of {list(PRESETS)}, not {preset!r}.")
    preset_row = date_ranges(tables, run_date).filter(F.col("preset") == preset).first()
    return DateRange(preset_row.start_date, preset_row.end_date)


def country_headline(tables: Tables, period: DateRange) -> DataFrame:
    """Compare session and play counts with the prior period for every country filter option.

    Events are attributed to the user's country, defined as the minimum ``country`` across all of the
    user's sessions. Countries and events are unioned and aggregated per user to avoid a join.
    """
    countries = tables[SESSION.table].select("user_id", "country").dropna()
    grouped = union_by_name([_build_activity_rows(tables, period), countries]).groupBy(
        "user_id"
    )
    per_user = grouped.agg(
        F.coalesce(F.min("country"), F.lit(UNKNOWN)).alias("country"), *totals(*_COUNTS)
    )
    with_unknown = union_by_name(
        [per_user, labels(countries.sparkSession, "country", [UNKNOWN])]
    )
    return (
        with_unknown.groupBy("country")
        .agg(*totals(*_COUNTS))
        .select("country", *_period_comparison_columns())
    )


def headline(
    tables: Tables,
    slot_quality: DataFrame,
    period: DateRange,
    countries: Sequence[str] = (),
) -> DataFrame:
    """Return session and play counts compared with the prior period, plus the mean slot quality.

    If ``countries`` is non-empty, the counts include only those countries.
    """
    if countries:
        activity = country_headline(tables, period).filter(
            F.col("country").isin(list(countries))
        )
    else:
        activity = _build_activity_rows(tables, period)
    return (
        union_by_name([activity, slot_quality.select("slot_quality_score")])
        .agg(*totals(*_COUNTS), F.avg("slot_quality_score").alias("avg_slot_quality"))
        .select(*_period_comparison_columns(), "avg_slot_quality")
    )


def _build_activity_rows(tables: Tables, period: DateRange) -> DataFrame:
    """Return one row per session or play in the current and prior periods, with a 0/1 indicator for each period."""
    prior = period.prior()
    combined_period = DateRange(prior.start, period.end)
    events_by_metric = {
        "sessions": tables[SESSION.table],
        "plays": tables[ENGAGEMENT.table].filter(is_play()),
    }
    return union_by_name(
        combined_period.select(df).select(
            "user_id",
            period.covers().cast("int").alias(metric),
            prior.covers().cast("int").alias(f"prior_{metric}"),
        )
        for metric, df in events_by_metric.items()
    )


def _period_comparison_columns() -> list[Column | str]:
    return [
        column
        for metric in ("sessions", "plays")
        for column in (
            metric,
            f"prior_{metric}",
            percent_change(metric, f"prior_{metric}").alias(f"{metric}_delta_pct"),
        )
    ]
