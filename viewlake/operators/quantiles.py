"""Weighted medians and quantiles, computed without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.measures import alias_columns, total, totals

# Together these bound the rank error at 0.6%: 1/200 + 1/1000.
SUMMARY_POINTS = 200
SKETCH_ACCURACY = 1000


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    sums: Mapping[str, Column],
    weight: Column | str | None = None,
) -> DataFrame:
    """Compute the exact interpolated median of non-null values per key, along with additive aggregates.

    Rows are first aggregated into a histogram with one row per key and value, then a cumulative sum
    locates the middle ranks. ``weight`` is an optional frequency weight for each row.
    """
    total_weight = total(
        F.lit(1) if weight is None else weight, where=value.isNotNull()
    )
    histogram = df.groupBy(*keys, value.alias("_value")).agg(
        total_weight.alias("_mass"), *alias_columns(sums)
    )
    lower = F.expr(
        "min(if(_running >= _whole - _running, cast(_value as double), null))"
    )
    upper = F.expr(
        "min(if(_running > _whole - _running, cast(_value as double), null))"
    )
    return (
        _with_cumulative_weight(histogram, keys)
        .groupBy(*keys)
        .agg(*totals(*sums), ((lower + upper) / 2).alias(output_col))
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Compute the exact total weight and approximate quantiles per key, using bounded-size sketches.

    ``percentile_approx`` does not support weights, so each weight is decomposed into powers of two,
    with one sketch per power. Evenly spaced quantiles from all sketches are then ranked together.
    """
    all_powers = f"transform(sequence(0, length(bin({weight_col})) - 1), bit -> shiftleft(1L, bit))"
    powers = f"filter({all_powers}, power -> {weight_col} & power > 0)"
    probabilities = ", ".join(
        f"{step / SUMMARY_POINTS}D" for step in range(1, SUMMARY_POINTS + 1)
    )
    sketches = (
        df.filter(F.col(value_col).isNotNull())
        .select(*keys, value_col, F.expr(f"explode({powers}) as _power"))
        .groupBy(*keys, "_power")
        .agg(
            F.sum("_power").alias("_mass"),
            F.expr(
                f"percentile_approx({value_col}, array({probabilities}), {SKETCH_ACCURACY}) as _points"
            ),
        )
    )
    points = sketches.select(*keys, "_mass", F.explode("_points").alias("_value"))
    estimates = {
        name: F.expr(f"min(if(_running >= {q}D * _whole, _value, null))")
        for name, q in quantiles.items()
    }
    exact_count = F.expr(f"max(_whole) div {SUMMARY_POINTS}").alias(count_col)
    return (
        _with_cumulative_weight(points, keys)
        .groupBy(*keys)
        .agg(exact_count, *alias_columns(estimates))
    )


def _with_cumulative_weight(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    cumulative = Window.partitionBy(*keys).orderBy("_value")
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_running": F.sum("_mass").over(cumulative),
            "_whole": F.sum("_mass").over(unbounded),
        }
    )
