"""Rates, percentages and totals. All ratios are null when the denominator is zero."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _decimal_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide integers as decimals, because doubles would round some exact ties incorrectly."""
    return F.try_divide(
        _to_column(numerator).cast("decimal(19,0)"),
        _to_column(denominator).cast("decimal(19,0)"),
    )


def rate(numerator: Column | str, denominator: Column | str, digits: int = 4) -> Column:
    """Return a ratio of counts, rounded half away from zero to six decimal places and then to ``digits``."""
    return F.round(F.round(_decimal_divide(numerator, denominator), 6), digits).cast(
        "double"
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio of counts as a percentage, rounded half up to two decimal places."""
    return (F.round(_decimal_divide(numerator, denominator), 4) * 100).cast("double")


def percent_change(current: str, prior: str) -> Column:
    return F.try_divide((F.col(current) - F.col(prior)) * 100.0, F.col(prior))


def round_score(score: Column, digits: int) -> Column:
    """Round a double half up, first removing floating-point error caused by summation order."""
    return F.round(F.round(score, 12), digits)


def scaled_score(
    weights: Mapping[str, float],
    ranges: Mapping[str, tuple],
    measure: Callable[[str], Column] = F.col,
) -> Column:
    """Return the weighted sum of measures, each min-max scaled to [0, 1].

    Measures with a zero-width or unknown range are skipped. A null in any other measure makes the score null.
    """
    score = F.lit(0.0)
    for name, weight in weights.items():
        min_value, max_value = ranges[name]
        if min_value is not None and max_value > min_value:
            score += weight * (
                (measure(name) - float(min_value)) / float(max_value - min_value)
            )
    return score


def total(value: Column | str, where: Column | str | None = None) -> Column:
    """Sum a column, optionally filtered by a condition, returning 0 instead of null if there are no values."""
    filtered_value = (
        value if where is None else F.when(_to_column(where), _to_column(value))
    )
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def totals(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to the original column name."""
    return [total(column).alias(column) for column in columns]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def translate(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up a key in a small static mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry)), key
    )
