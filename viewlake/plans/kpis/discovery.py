"""Discovery KPIs: the impression-to-click-to-play funnel by surface and slot.

Tile impressions do not record a ``surface``, so it is joined from browse events in the same visit
within two minutes. A tile counts once per matching browse event, or once if there is no match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.events import fill_unknown
from viewlake.functions.measures import (
    alias_columns,
    rate,
    round_score,
    scaled_score,
    total,
    totals,
)
from viewlake.functions.times import MINUTE, DateRange, hour_start, utc_date
from viewlake.operators.frames import compute_value_ranges
from viewlake.operators.intervals import (
    IntervalJoinSpec,
    TimeWindow,
    weighted_interval_join,
)
from viewlake.operators.joins import lookup_join
from viewlake.operators.numbering import with_row_number
from viewlake.operators.quantiles import aggregate_with_median
from viewlake.plans.silver.views import with_exposure_seq
from viewlake.session import materialize

VISIT_KEY = ("session_id", "user_id")
SLOT_KEY = ("row_id", "position")
FUNNEL_COUNTS = ("impressions", "clicks", "conversions")
SURFACE_WINDOW = TimeWindow.around(2 * MINUTE)

# Weight of each min-max scaled metric in the slot quality score.
QUALITY_WEIGHTS = {"ctr": 0.4, "cvr": 0.4, "avg_dwell_ms": 0.1, "avg_preview_ms": 0.1}

_OUTCOME_COLUMNS = (
    "clicked",
    "conversion_flag",
    "conversion_latency_sec",
    "dwell_ms",
    "preview_watch_ms",
)
_TILE_COLUMNS = (*VISIT_KEY, *SLOT_KEY, "occurred_at", *_OUTCOME_COLUMNS)


def tiles_with_surface(
    tiles: DataFrame, browses: DataFrame, period: DateRange | None = None
) -> DataFrame:
    """Join tiles to browse events, adding a nullable ``surface`` and a ``pairs`` weight.

    ``pairs`` is the number of tile-browse pairs a row represents, or 1 for an unmatched tile.
    If given, ``period`` filters both scans before the join.
    """
    joined = weighted_interval_join(
        select_tile_outcomes(tiles, period),
        VISIT_KEY,
        build_surface_join_spec(browses, period),
    )
    return joined.withColumn("pairs", F.coalesce("pairs", F.lit(1)))


def select_tile_outcomes(
    tiles: DataFrame, period: DateRange | None = None
) -> DataFrame:
    """Select the tile columns used by the funnels, optionally filtering to ``period``."""
    columns = [name for name in tiles.columns if name in _TILE_COLUMNS]
    return (period.select(tiles) if period else tiles).select(columns)


def build_surface_join_spec(
    browses: DataFrame, period: DateRange | None = None
) -> IntervalJoinSpec:
    """Build the interval join spec for browse events that can match tiles in ``period``."""
    browses = period.select(browses, SURFACE_WINDOW.before) if period else browses
    return IntervalJoinSpec(browses, SURFACE_WINDOW, "pairs", by=["surface"])


def funnel_counts(weight: Column | str = "pairs") -> dict[str, Column]:
    """Return aggregate expressions for `FUNNEL_COUNTS`, weighting each tile row by ``weight``."""
    return {
        "impressions": total(weight),
        "clicks": total(weight, where="clicked"),
        "conversions": total(weight, where="conversion_flag"),
    }


def funnel_rates(cvr_column: str = "cvr") -> dict[str, Column]:
    """Return expressions for CTR (clicks per impression) and CVR (conversions per click)."""
    return {
        "ctr": rate("clicks", "impressions"),
        cvr_column: rate("conversions", "clicks"),
    }


def day_date() -> Column:
    return utc_date("occurred_at").alias("day_date")


def discovery_funnel(tile_pairs: DataFrame) -> DataFrame:
    """Compute the hourly funnel from `tiles_with_surface`, with the exact median click-to-play latency.

    ``surface_missing`` distinguishes a null surface from the literal value ``unknown``.
    """
    latency = F.nullif("conversion_latency_sec", F.lit(0))
    median_name = "median_time_to_play_sec"
    hourly = tile_pairs.withColumn("hr", hour_start("occurred_at"))
    funnel = aggregate_with_median(
        hourly,
        ["hr", "surface", *SLOT_KEY],
        latency,
        median_name,
        funnel_counts(),
        "pairs",
    )
    surface_columns = fill_unknown("surface"), F.col("surface").isNull().alias(
        "surface_missing"
    )
    return funnel.select(
        "hr",
        *surface_columns,
        *SLOT_KEY,
        *FUNNEL_COUNTS,
        *alias_columns(funnel_rates("cvr_click_to_play")),
        median_name,
    )


def daily_cells(tile_pairs: DataFrame) -> DataFrame:
    """Aggregate `tiles_with_surface` by day, surface label and slot, for reuse by micro intent and slot quality.

    Zero dwell and preview times are treated as missing. The ``unplaced_`` columns count the subset
    of each group with a null surface.
    """
    null_surface_counts = funnel_counts(
        F.when(F.col("surface").isNull(), F.col("pairs"))
    )
    return tile_pairs.groupBy(day_date(), fill_unknown("surface"), *SLOT_KEY).agg(
        *alias_columns(funnel_counts()),
        *(
            count.alias(f"unplaced_{name}")
            for name, count in null_surface_counts.items()
        ),
        *(
            F.expr(
                f"sum(double({column}) * pairs) / sum(if({column} != 0, pairs, null)) as avg_{column}"
            )
            for column in ("dwell_ms", "preview_watch_ms")
        ),
    )


def micro_intent(cells: DataFrame) -> DataFrame:
    """Return mean dwell and preview times with click and conversion rates, from `daily_cells`."""
    metrics = [
        "impressions",
        "avg_dwell_ms",
        "avg_preview_watch_ms",
        "clicks",
        "ctr",
        "conversions",
    ]
    with_rates = cells.withColumns(funnel_rates("cvr_click_to_play"))
    return with_rates.select(
        "day_date", "surface", *SLOT_KEY, *metrics, "cvr_click_to_play"
    )


def slot_quality(cells: DataFrame) -> DataFrame:
    """Score each slot in `daily_cells` using `QUALITY_WEIGHTS` and assign a dense rank.

    A slot with no clicks has a null conversion rate and therefore a null score; nulls rank first.
    """
    slots = materialize(_compute_slot_metrics(cells))
    score = scaled_score(QUALITY_WEIGHTS, compute_value_ranges(slots, QUALITY_WEIGHTS))
    scored = slots.withColumns(
        {
            "slot_quality_score": round_score(score, 4),
            "fine_score": round_score(score, 9),
        }
    )
    ranks = with_row_number(
        scored.select("fine_score").distinct(),
        [],
        [F.desc_nulls_first("fine_score")],
        "quality_rank",
    )
    return lookup_join(scored, ranks, ["fine_score"], match_nulls=True).drop(
        "fine_score"
    )


def _compute_slot_metrics(cells: DataFrame) -> DataFrame:
    """Compute rates and mean dwell and preview times per surface and slot.

    Null and non-null surfaces get separate rates. Times are the mean of the daily means per
    surface label, so null and literal ``unknown`` surfaces share them.
    """
    surface_columns, null_surface_columns = (
        [f"{prefix}_{name}" for name in FUNNEL_COUNTS]
        for prefix in ("placed", "unplaced")
    )
    mean_times = [
        F.expr(
            f"coalesce(if(row_id is null or position is null, null, avg(nullif({daily_column}, 0))), 0) as {name}"
        )
        for name, daily_column in {
            "avg_dwell_ms": "avg_dwell_ms",
            "avg_preview_ms": "avg_preview_watch_ms",
        }.items()
    ]
    unpivot_expr = f"stack(2, false, {', '.join(surface_columns)}, true, {', '.join(null_surface_columns)})"
    return (
        cells.withColumns(
            {
                f"placed_{name}": F.expr(f"{name} - unplaced_{name}")
                for name in FUNNEL_COUNTS
            }
        )
        .groupBy("surface", *SLOT_KEY)
        .agg(*totals(*surface_columns, *null_surface_columns), *mean_times)
        .select("*", F.expr(unpivot_expr).alias("surface_missing", *FUNNEL_COUNTS))
        .filter(F.col("impressions") > 0)
        .select(
            "surface",
            "surface_missing",
            *SLOT_KEY,
            *alias_columns(funnel_rates()),
            "avg_dwell_ms",
            "avg_preview_ms",
        )
    )


def exposure_decay(tiles: DataFrame) -> DataFrame:
    """Compute click and conversion rates by the number of times the user has been shown the title."""
    return (
        with_exposure_seq(tiles, "clicked", "conversion_flag")
        .groupBy("exposure_seq")
        .agg(*alias_columns(funnel_counts(F.lit(1))))
        .withColumns(
            {
                "ctr": rate("clicks", "impressions"),
                "conv_rate": rate("conversions", "impressions"),
            }
        )
    )
