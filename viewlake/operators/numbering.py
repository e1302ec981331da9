"""Consecutive row numbering for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.operators.joins import lookup_join
from viewlake.session import materialize

# Rows are counted per hash bucket to keep the result small regardless of key cardinality.
NUM_HASH_BUCKETS = 65_536
SKEW_ROW_THRESHOLD = 20_000
SKEW_FACTOR = 4


def with_chunked_row_number(
    df: DataFrame,
    keys: Sequence[str],
    chunk_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each key's rows from 1 by ``chunk_cols`` and then ``order_by``, sorting each chunk independently.

    The row number is the position within the chunk plus the row count of the key's preceding chunks.
    """
    partition_cols = [*keys, *chunk_cols]
    cumulative = Window.partitionBy(*keys).orderBy(*chunk_cols)
    chunk_sizes = df.groupBy(*partition_cols).count()
    offsets = chunk_sizes.select(
        *partition_cols,
        (F.sum("count").over(cumulative) - F.col("count")).alias("_offset"),
    )
    numbered = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
    )
    joined = lookup_join(numbered, offsets, partition_cols, "inner", match_nulls=True)
    return joined.withColumn(output_col, F.col("_offset") + F.col(output_col)).drop(
        "_offset"
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    skew_threshold: int = SKEW_ROW_THRESHOLD,
) -> DataFrame:
    """Add a bigint ``row_number()`` partitioned by ``keys``, without sorting a hot key in a single task.

    One pass over the key columns detects skewed hash buckets. Their rows are range-partitioned on
    the sort order and numbered in chunks; all other rows use a regular window function.
    ``order_by`` should be unique within a key, since tied rows cannot be split across ranges.
    """
    bucket = F.pmod(F.xxhash64(F.lit(0), *keys), NUM_HASH_BUCKETS)
    skewed_buckets = _find_skewed_buckets(df, bucket, skew_threshold)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    if not skewed_buckets:
        return df.withColumn(output_col, row_number)

    # Range boundaries are sampled, so materialize the chunks to keep counting and numbering consistent.
    partitioned = df.filter(bucket.isin(skewed_buckets)).repartitionByRange(
        *keys, *order_by
    )
    chunks = materialize(partitioned.withColumn("_chunk", F.spark_partition_id()))
    numbered = with_chunked_row_number(
        chunks, keys, ["_chunk"], order_by, output_col
    ).drop("_chunk")
    return (
        df.filter(~bucket.isin(skewed_buckets))
        .withColumn(output_col, row_number)
        .unionByName(numbered)
    )


def _find_skewed_buckets(
    df: DataFrame, bucket: Column, skew_threshold: int
) -> list[int]:
    """Return the buckets that exceed both the absolute and relative skew thresholds.

    At most `NUM_HASH_BUCKETS` counts are collected to the driver.
    """
    large_bucket_sizes = dict(
        df.groupBy(bucket).count().filter(F.col("count") > skew_threshold).collect()
    )
    avg_size = sum(large_bucket_sizes.values()) / NUM_HASH_BUCKETS
    return [
        bucket_id
        for bucket_id, size in large_bucket_sizes.items()
        if size > SKEW_FACTOR * avg_size
    ]
