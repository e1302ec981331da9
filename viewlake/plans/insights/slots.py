"""Slot analyses that correct the standard funnel for double counting and title appeal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.events import fill_unknown
from viewlake.functions.measures import alias_columns, totals
from viewlake.operators.joins import lookup_join
from viewlake.operators.nearest import with_nearest_event
from viewlake.plans.kpis.discovery import (
    SLOT_KEY,
    SURFACE_WINDOW,
    VISIT_KEY,
    day_date,
    funnel_counts,
    funnel_rates,
    select_tile_outcomes,
)
from viewlake.session import materialize

BIAS_ITERATIONS = 10


def nearest_surface_funnel(tiles: DataFrame, browses: DataFrame) -> DataFrame:
    """Compute the daily slot funnel, counting each tile once under the surface of its nearest browse event."""
    joined = with_nearest_event(
        select_tile_outcomes(tiles),
        browses,
        VISIT_KEY,
        SURFACE_WINDOW.before,
        "surface",
    )
    counts = joined.groupBy(day_date(), fill_unknown("surface"), *SLOT_KEY).agg(
        *alias_columns(funnel_counts(F.lit(1)))
    )
    return counts.withColumns(funnel_rates())


def position_bias(tiles: DataFrame, iterations: int = BIAS_ITERATIONS) -> DataFrame:
    """Estimate each slot's position bias relative to the best slot, controlling for title appeal.

    Click probability is modelled as slot bias times title appeal, fitted by alternating updates.
    The tiles are scanned once; the iterations run on materialized counts per title and slot.
    """
    group_keys = ["content_id", *SLOT_KEY]
    grouped = tiles.dropna(subset=group_keys).groupBy(*group_keys)
    counts = materialize(
        grouped.agg(
            F.count("*").alias("impressions"), F.count_if("clicked").alias("clicks")
        )
    )

    title_window = Window.partitionBy("content_id")
    appeal = _divide_or_zero(
        F.sum("clicks").over(title_window),
        F.expr("sum(impressions * bias)").over(title_window),
    )
    bias = _divide_or_zero(F.sum("clicks"), F.expr("sum(impressions * appeal)"))

    def update_slot_bias(counts_with_bias: DataFrame) -> DataFrame:
        by_slot = counts_with_bias.withColumn("appeal", appeal).groupBy(*SLOT_KEY)
        return materialize(
            by_slot.agg(*totals("impressions", "clicks"), bias.alias("bias"))
        )

    slots = update_slot_bias(counts.withColumn("bias", F.lit(1.0)))
    for _ in range(iterations - 1):
        slots = update_slot_bias(
            lookup_join(counts, slots.select(*SLOT_KEY, "bias"), SLOT_KEY, "inner")
        )
    max_bias = slots.agg(F.max("bias")).scalar()
    return slots.select(
        *SLOT_KEY,
        "impressions",
        "clicks",
        F.try_divide("bias", max_bias).alias("relative_bias"),
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
