"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def labels(spark: SparkSession, column: str, values: Iterable[str | int]) -> DataFrame:
    """Create one row per value. Union the result in before aggregating to keep empty groups in a report."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results, using Arrow to avoid starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, row_type)
    table = pa.table([pa.array(column) for column in zip(*rows)], names=row_type.names)
    return spark.createDataFrame(table, row_type).coalesce(1)


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column that, unlike with plain ``withColumn``, is not recomputed by each filter on it."""
    return df.withColumn(output_col, F.explode(F.array(expr)))


def compute_value_ranges(
    df: DataFrame, columns: Iterable[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Compute the minimum and maximum of each column in a single pass."""
    bounds = df.agg(
        *(F.struct(F.min(name), F.max(name)).alias(name) for name in columns)
    ).first()
    return {name: tuple(min_max) for name, min_max in bounds.asDict().items()}
