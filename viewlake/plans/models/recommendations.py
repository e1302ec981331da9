"""Recommend ten unplayed titles per user by factorising the user-item interaction matrix.

The model is MLlib's ALS for implicit feedback (Hu, Koren and Volinsky, ICDM 2008). Plays are
deduplicated by user and title, so repeat plays on a shared account carry no extra weight.
"""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.events import is_play
from viewlake.functions.times import timestamp_literal
from viewlake.operators.frames import create_empty_df, union_by_name
from viewlake.operators.joins import lookup_join
from viewlake.operators.numbering import with_row_number
from viewlake.plans.models.registry import report_metrics, save_model
from viewlake.session import materialize
from viewlake.sources.store import Store, Transaction

RECOMMENDATIONS_TABLE = "recommendations"
TOP_K = 10

# Maximum number of title vectors per broadcast. A larger catalogue is scored one shard at a time.
TITLES_PER_SHARD = 200_000

_ALS_SETTINGS = {
    "rank": 8,
    "regParam": 0.5,
    "alpha": 10.0,
    "maxIter": 8,
    "implicitPrefs": True,
    "seed": 7,
}
_RECOMMENDATION_SCHEMA = "user_id string, place int, content_id string, score double"
_MAX_SCORES_IN_MEMORY = 4_000_000


def train_and_recommend(
    engagements_df: DataFrame, store: Store, split_time: date | datetime
) -> DataFrame:
    """Fit on plays before ``split_time``, save the model and recommendations, and report hit rates on later plays."""
    plays_df = engagements_df.filter(is_play()).dropna(
        subset=["user_id", "content_id", "occurred_at"]
    )
    is_past = (F.min("occurred_at") < timestamp_literal(split_time)).alias("is_past")
    interactions_df = materialize(
        plays_df.groupBy("user_id", "content_id").agg(is_past)
    )

    if interactions_df.filter("is_past").isEmpty():
        with store.transaction() as txn:
            txn.overwrite(
                RECOMMENDATIONS_TABLE,
                create_empty_df(store.spark, _RECOMMENDATION_SCHEMA),
            )
        return store.read(RECOMMENDATIONS_TABLE)

    with store.transaction() as txn:
        users_df, titles_df = _write_id_mappings(txn, interactions_df.filter("is_past"))
        indexed_df = lookup_join(
            lookup_join(interactions_df, users_df, ["user_id"], "inner"),
            titles_df,
            ["content_id"],
            "inner",
        )
        pairs_df = materialize(indexed_df.select("user", "item", "is_past"))
        train_df = pairs_df.filter("is_past")
        held_out_df = pairs_df.filter("not is_past")

        model = _fit_als(train_df)
        save_model(store, txn, model)
        user_factors_df = model.userFactors.toDF("user", "vector")
        item_factors_df = model.itemFactors.toDF("item", "vector")
        top_k_df = materialize(
            recommend_top_unplayed(user_factors_df, item_factors_df, train_df)
        )
        recommendations_df = lookup_join(
            lookup_join(top_k_df, users_df, ["user"], "inner"),
            titles_df,
            ["item"],
            "inner",
        )
        txn.overwrite(
            RECOMMENDATIONS_TABLE,
            recommendations_df.select("user_id", "place", "content_id", "score"),
        )

    report_metrics(
        store,
        **_compute_hit_rates(
            top_k_df,
            _find_popularity_baseline_hits(held_out_df, titles_df, train_df),
            held_out_df,
        ),
    )
    return store.read(RECOMMENDATIONS_TABLE)


def _write_id_mappings(
    txn: Transaction, train_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign the dense integer ids ALS requires and persist them, since the saved model is unusable without them."""
    viewer_counts_df = train_df.groupBy("content_id").agg(F.count("*").alias("viewers"))
    txn.overwrite(
        "users",
        with_row_number(train_df.select("user_id").distinct(), [], ["user_id"], "user"),
    )
    txn.overwrite(
        "titles", with_row_number(viewer_counts_df, [], ["content_id"], "item")
    )
    return txn["users"], txn["titles"]


def _fit_als(train_df: DataFrame) -> ALSModel:
    num_blocks = train_df.sparkSession.sparkContext.defaultParallelism
    return ALS(numUserBlocks=num_blocks, numItemBlocks=num_blocks, **_ALS_SETTINGS).fit(
        train_df.withColumn("rating", F.lit(1.0))
    )


def recommend_top_unplayed(
    user_factors_df: DataFrame,
    item_factors_df: DataFrame,
    played_df: DataFrame,
    length: int = TOP_K,
    shard_titles: int = TITLES_PER_SHARD,
) -> DataFrame:
    """Return the exact top ``length`` unplayed items per ``user``, ranked by the dot product of their factors.

    Item ids must be consecutive from 1. Each item shard is broadcast and scored against blocks of users
    on the executors, so only each user's top items per shard are emitted as rows. A shard's result is
    materialized and its broadcast released before the next shard is collected.
    """
    shard_id = F.expr(f"(item - 1) div {shard_titles}")
    shard_filters = [
        shard_id == i for i in range(math.ceil(item_factors_df.count() / shard_titles))
    ]
    candidates_df = union_by_name(
        _rank_shard_items(
            user_factors_df,
            item_factors_df.filter(in_shard),
            played_df.filter(in_shard),
            length,
        )
        for in_shard in shard_filters
    )
    rank = F.row_number().over(
        Window.partitionBy("user").orderBy(F.desc("score"), "item")
    )
    return candidates_df.withColumn("place", rank).filter(F.col("place") <= length)


def _rank_shard_items(
    user_factors_df: DataFrame,
    item_factors_df: DataFrame,
    played_df: DataFrame,
    length: int,
) -> DataFrame:
    item_ids, vectors = zip(*sorted(item_factors_df.select("item", "vector").collect()))
    first_item_id, length = item_ids[0], min(length, len(item_ids))
    block_size = max(1, _MAX_SCORES_IN_MEMORY // len(item_ids))
    shard_broadcast = user_factors_df.sparkSession.sparkContext.broadcast(
        np.array(vectors, "float32").T
    )

    def score_batches(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                block = batch.slice(start, block_size)
                scores = (
                    block["vector"].flatten().to_numpy().reshape(block.num_rows, -1)
                    @ shard_broadcast.value
                )
                played_ids = block["played"]
                scores[
                    played_ids.value_parent_indices().to_numpy(),
                    played_ids.flatten().to_numpy() - first_item_id,
                ] = -np.inf
                top_indices = np.argpartition(scores, -length, axis=1)[:, -length:]
                top_scores = (
                    np.take_along_axis(scores, top_indices, axis=1)
                    .ravel()
                    .astype("float64")
                )
                columns = (
                    np.repeat(block["user"].to_numpy(), length),
                    top_indices.ravel() + first_item_id,
                    top_scores,
                )
                unplayed_mask = np.isfinite(top_scores)
                yield pa.record_batch(
                    [column[unplayed_mask] for column in columns],
                    ["user", "item", "score"],
                )

    # Each user's collected list of played items is bounded by the shard size.
    played_items_df = played_df.groupBy("user").agg(
        F.collect_list("item").alias("played")
    )
    users_df = user_factors_df.select(F.col("user").cast("long"), "vector").join(
        played_items_df, "user", "left"
    )
    num_partitions = user_factors_df.sparkSession.sparkContext.defaultParallelism
    try:
        return materialize(
            users_df.repartition(num_partitions, "user").mapInArrow(
                score_batches, "user bigint, item bigint, score double"
            )
        )
    finally:
        shard_broadcast.unpersist()


def _find_popularity_baseline_hits(
    held_out_df: DataFrame, titles_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Return the held-out plays that are among the `TOP_K` most popular titles the user had not yet played.

    A title's position for a user is its popularity rank minus the number of higher-ranked titles they have played.
    """
    ranks_df = with_row_number(
        titles_df, [], [F.desc("viewers"), "item"], "rank"
    ).select("item", "rank")
    num_played_above = F.count_if("is_past").over(
        Window.partitionBy("user").orderBy("rank")
    )
    ranked_df = lookup_join(
        union_by_name([held_out_df, train_df]), ranks_df, ["item"], "inner"
    ).withColumn("place", F.col("rank") - num_played_above)
    return ranked_df.filter(~F.col("is_past") & (F.col("place") <= TOP_K))


def _compute_hit_rates(
    top_k_df: DataFrame, baseline_df: DataFrame, held_out_df: DataFrame
) -> dict[str, float | None]:
    """Compute the share of held-out users who played a recommended title, for the model and the popularity baseline."""
    dfs_by_metric = {"hit_rate": top_k_df, "most_viewed_hit_rate": baseline_df}
    recommended_df = union_by_name(
        df.selectExpr("user", "item", f"1 as {name}")
        for name, df in dfs_by_metric.items()
    )
    return (
        held_out_df.join(recommended_df, ["user", "item"], "left")
        .groupBy("user")
        .agg(*(F.max(F.zeroifnull(name)).alias(name) for name in dfs_by_metric))
        .agg(
            F.count("*").alias("held_out_users"),
            *(F.avg(name).alias(name) for name in dfs_by_metric),
        )
        .first()
        .asDict()
    )
