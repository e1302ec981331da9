"""Joins that handle key skew on either side."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.frames import union_by_name
from viewlake.session import materialize

# Maximum number of 64-bit hashes to broadcast; larger sets use a shuffle join.
BROADCAST_HASH_LIMIT = 5_000_000
# Up to this many events per key, comparing a row with every event is cheaper than sorting.
MAX_COLD_KEY_EVENTS = 64

JoinFunction = Callable[..., DataFrame]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. That fails when the lookup table is
    aggregated on the join keys or the result is grouped by them. Adding a temporary hash to the join
    keys satisfies both conditions, and lets the sort compare one number instead of long IDs.
    """
    left = rows.withColumn("_hash", F.xxhash64(*keys))
    aliases = {key: f"_table_{key}" for key in ["_hash", *keys]}
    right = lookup_df.withColumn("_hash", F.xxhash64(*keys)).withColumnsRenamed(aliases)
    equality_op = "<=>" if match_nulls else "="
    condition = " and ".join(
        f"{key} {equality_op} {alias}" for key, alias in aliases.items()
    )
    return left.join(right, F.expr(condition), how).drop("_hash", *aliases.values())


def join_by_key_size(
    rows: DataFrame,
    events: Sequence[DataFrame],
    keys: Sequence[str],
    quiet: JoinFunction,
    busy: JoinFunction,
    limit: int = MAX_COLD_KEY_EVENTS,
) -> DataFrame:
    """Join cold keys using ``quiet`` and hot keys using ``busy``, then union the results.

    A key is cold if it has at most ``limit`` rows in each of ``events``, determined in one counting pass.
    Each function receives its subset of ``rows`` and of each of ``events``. Both must produce equivalent
    results, so a cold key whose hash collides with a hot key just takes the slower path. The hot-key
    subsets are materialized, so pass only the required columns.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = union_by_name(
        df.groupBy(key_hash.alias("_busy")).count() for df in events
    )
    hot_hashes = materialize(key_counts.filter(F.col("count") > limit).select("_busy"))
    num_hot_hashes = hot_hashes.count()
    if not num_hot_hashes:
        return quiet(rows, *events)
    if num_hot_hashes <= BROADCAST_HASH_LIMIT:
        hot_hashes = F.broadcast(hot_hashes)

    def filter_inputs(how: str) -> list[DataFrame]:
        return [
            df.join(hot_hashes, key_hash == F.col("_busy"), how)
            for df in (rows, *events)
        ]

    return quiet(*filter_inputs("left_anti")).unionByName(
        busy(*map(materialize, filter_inputs("left_semi")))
    )
