"""Deduplication that keeps the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` (column names or SQL expressions) for each key.

    Using an aggregate rather than a window function reduces duplicates to one row per key and
    input task before the shuffle.
    """
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    latest = df.groupBy(*keys).agg(
        F.expr(
            f"max_by(struct({value_cols}), struct({', '.join(order_by)})) as _winner"
        )
    )
    return latest.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )
