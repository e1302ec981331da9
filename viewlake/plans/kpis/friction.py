"""Playback friction KPIs, based on a weighted sum of min-max scaled startup latency and rebuffering."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.events import fill_unknown
from viewlake.functions.measures import alias_columns, round_score, scaled_score, total
from viewlake.functions.times import MINUTE, DateRange
from viewlake.operators.frames import compute_value_ranges
from viewlake.operators.intervals import (
    IntervalJoinSpec,
    TimeWindow,
    flag_events_in_window,
    weighted_interval_join,
)
from viewlake.plans.kpis.discovery import (
    FUNNEL_COUNTS,
    SLOT_KEY,
    VISIT_KEY,
    day_date,
    funnel_counts,
    funnel_rates,
    build_surface_join_spec,
    select_tile_outcomes,
)

# Weight of each min-max scaled metric in the session friction score.
FRICTION_WEIGHTS = {"join_time_ms": 0.5, "rebuffer_sec": 1.0, "rebuffer_count": 0.5}

SESSION_WINDOW = TimeWindow.around(5 * MINUTE)


def friction_ranges(sessions: DataFrame) -> dict[str, tuple]:
    """Return the range of each friction metric across sessions with a non-null join time."""
    return compute_value_ranges(
        sessions.filter(F.col("join_time_ms").isNotNull()), FRICTION_WEIGHTS
    )


def friction_score(sessions: DataFrame) -> Column:
    """Return the unclamped friction score, scaled across ``sessions``; null if a contributing metric is null."""
    return scaled_score(FRICTION_WEIGHTS, friction_ranges(sessions))


def friction_heatmap(sessions: DataFrame) -> DataFrame:
    """Compute mean friction per day, device model and country, grouping nulls separately from a literal ``unknown``."""
    return sessions.groupBy(
        day_date(),
        fill_unknown("device_model"),
        F.col("device_model").isNull().alias("device_missing"),
        fill_unknown("country"),
        F.col("country").isNull().alias("country_missing"),
    ).agg(
        F.avg(friction_score(sessions)).alias("avg_friction_score"),
        F.count("*").alias("sessions"),
    )


def friction_adjusted_cvr(
    tiles: DataFrame,
    browses: DataFrame,
    sessions: DataFrame,
    period: DateRange | None = None,
    tile_pairs: DataFrame | None = None,
) -> DataFrame:
    """Compute the daily slot funnel, discounting each conversion by the friction of its matching sessions.

    Each pair from `tiles_with_surface` counts once per session within five minutes, or once with all
    friction metrics set to 0 if none matches. Pass ``tile_pairs`` to reuse precomputed pairs for ``period``.
    Scaling ranges come from sessions matching any of the ``tiles``, regardless of ``period``, so scores
    are comparable across periods.
    """
    matched_sessions = flag_events_in_window(
        sessions, tiles, VISIT_KEY, SESSION_WINDOW, "has_tile"
    ).filter("has_tile")
    score = partial(scaled_score, FRICTION_WEIGHTS, friction_ranges(matched_sessions))
    session_columns = _friction_discount_columns(score(F.zeroifnull))
    default_columns = _friction_discount_columns(score(lambda _: F.lit(0)))
    sessions = period.select(sessions, SESSION_WINDOW.before) if period else sessions
    join_specs = [
        IntervalJoinSpec(
            sessions.withColumns(session_columns),
            SESSION_WINDOW,
            "sessions",
            sums=list(session_columns),
        )
    ]
    if tile_pairs is None:
        tile_pairs = select_tile_outcomes(tiles, period)
        join_specs = [build_surface_join_spec(browses, period), *join_specs]
    joined = weighted_interval_join(tile_pairs, VISIT_KEY, *join_specs).fillna(
        {"pairs": 1}
    )

    defaults = {**default_columns, "sessions": F.lit(1)}
    friction, credit, weight = (
        F.col("pairs") * F.coalesce(name, default) for name, default in defaults.items()
    )
    daily_totals = joined.groupBy(day_date(), fill_unknown("surface"), *SLOT_KEY).agg(
        *alias_columns(funnel_counts(weight)),
        total(credit, where="conversion_flag").alias("credit"),
        total(friction).alias("friction"),
    )
    return daily_totals.select(
        "day_date",
        "surface",
        *SLOT_KEY,
        *FUNNEL_COUNTS,
        *alias_columns(funnel_rates()),
        round_score(F.try_divide("credit", "clicks"), 4).alias("cvr_adj_friction"),
        (F.col("friction") / F.col("impressions")).alias("avg_friction_score"),
    )


def _friction_discount_columns(score: Column) -> dict[str, Column]:
    """Return the friction score and the conversion credit, which is 1 minus the score clamped to [0, 1]."""
    return {
        "friction": score,
        "credit": 1 - F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)),
    }
