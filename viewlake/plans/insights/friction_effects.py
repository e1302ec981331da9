"""Friction score validation: lagged correlation with conversion, and a regression check of its hand-set weights."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.functions.times import HOUR, units_since_epoch
from viewlake.operators.frames import labels, create_literal_df, union_by_name
from viewlake.plans.kpis.friction import FRICTION_WEIGHTS, friction_score

LAG_HOURS = range(7)

# Relative tolerance: floating-point summation order can make the means of identical scores differ by this much.
_FLOAT_TOLERANCE = 1e-12


def compute_lagged_correlation(sessions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Correlate hourly mean friction with the conversion rate N hours later, for each N in `LAG_HOURS`."""
    hour = units_since_epoch("occurred_at", HOUR).alias("hour")
    hourly_friction = sessions.groupBy(hour).agg(
        F.avg(friction_score(sessions)).alias("friction")
    )
    cvr = F.try_divide(F.count_if("conversion_flag"), F.count_if("clicked"))
    lagged_pairs = (
        hourly_friction.withColumn("lag_hours", F.explode(F.lit(list(LAG_HOURS))))
        .withColumn("hour", F.expr("hour + lag_hours"))
        .join(tiles.groupBy(hour).agg(cvr.alias("cvr")), "hour")
        .dropna()
    )

    def has_variance(column: str) -> Column:
        return F.max(column) - F.min(column) > _FLOAT_TOLERANCE * F.max(F.abs(column))

    pearson = F.try_divide(
        F.covar_pop("friction", "cvr"), F.stddev_pop("friction") * F.stddev_pop("cvr")
    )
    correlation = F.when(has_variance("friction") & has_variance("cvr"), pearson)
    return (
        union_by_name(
            [lagged_pairs, labels(sessions.sparkSession, "lag_hours", LAG_HOURS)]
        )
        .groupBy("lag_hours")
        .agg(F.count("hour").alias("hour_pairs"), correlation.alias("correlation"))
    )


def fit_weights(sessions: DataFrame) -> DataFrame:
    """Fit an ordinary least squares regression of viewing time on the friction measures.

    Coefficients are in seconds per unit of each measure, and are null if there is no unique solution.
    The normal equations are aggregated in one pass. Because the inputs are integers, the sums and the
    solution are exact, so detecting a singular system needs no tolerance.
    """
    terms = ["intercept", *FRICTION_WEIGHTS]
    target = "duration_sec"
    observations = sessions.dropna(subset=[*FRICTION_WEIGHTS, target]).withColumn(
        "intercept", F.lit(1)
    )
    column_pairs = list(combinations_with_replacement([*terms, target], 2))[:-1]
    partial_sums = observations.agg(
        *(_partial_products(*pair) for pair in column_pairs)
    ).first()
    moments = {
        frozenset(pair): Fraction(
            sum(int(part or 0) << shift for part, shift in zip(parts, (64, 32, 32, 0)))
        )
        for pair, parts in zip(column_pairs, partial_sums)
    }

    coefficients = _solve_normal_equations(
        [
            [moments[frozenset((row, column))] for column in [*terms, target]]
            for row in terms
        ]
    )
    session_count = int(moments[frozenset(["intercept"])])
    rows = [
        (term, float(coefficients[index]) if coefficients else None, session_count)
        for index, term in enumerate(terms)
    ]
    return create_literal_df(
        sessions.sparkSession, rows, "term string, coefficient double, sessions bigint"
    )


def _partial_products(left_col: str, right_col: str) -> Column:
    """Sum the four partial products of two columns, splitting each into its high and low 32 bits to avoid overflow."""
    halves = (
        [f"shiftright(bigint({name}), 32)", f"{name} & 4294967295"]
        for name in (left_col, right_col)
    )
    return F.array(
        *(
            F.expr(f"sum(cast({x} as decimal(18, 0)) * ({y}))")
            for x, y in product(*halves)
        )
    )


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve the normal equations by Gauss-Jordan elimination on their augmented matrix.

    Return None on a zero pivot, which for normal equations means there is no unique solution.
    """
    for index in range(len(matrix)):
        pivot = matrix[index][index]
        if not pivot:
            return None
        pivot_row = [value / pivot for value in matrix[index]]
        matrix = [
            [
                value - row[index] * pivot_row_value
                for value, pivot_row_value in zip(row, pivot_row)
            ]
            for row in matrix
        ]
        matrix[index] = pivot_row
    return [row[-1] for row in matrix]
