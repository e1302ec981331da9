"""Entry points for running gold jobs against a directory of tables. Each writes to a new scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import BROWSE, TILE
from viewlake.operators.joins import lookup_join
from viewlake.plans.gold.end_to_end import run_end_to_end
from viewlake.plans.gold.publish import publish_kpis
from viewlake.plans.gold.slot_funnel import FUNNEL_KEY, SLOT_FUNNEL, refresh_slot_funnel
from viewlake.plans.gold.star import (
    FACT_DATE,
    FACTS,
    build_star,
    build_slim_view,
    write_star,
)
from viewlake.plans.ingest.queries import event_folders
from viewlake.plans.kpis.discovery import FUNNEL_COUNTS
from viewlake.plans.silver.merge import merge_batch
from viewlake.plans.silver.queries import create_scratch_silver
from viewlake.session import create_scratch_folder
from viewlake.sources.dataset import Dataset
from viewlake.sources.store import Snapshot, Store


def _build_gold_snapshot(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Snapshot:
    gold = Store(spark, create_scratch_folder(spark, "gold"))
    write_star(Dataset(spark, data_dir), gold, table_names)
    return gold.snapshot()


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension_name: str
) -> DataFrame:
    return _build_gold_snapshot(spark, data_dir, dimension_name)[dimension_name]


def _build_slim_fact(spark: SparkSession, data_dir: str, fact_name: str) -> DataFrame:
    view_df = build_slim_view(
        _build_gold_snapshot(spark, data_dir, fact_name, *FACTS[fact_name].view_joins),
        fact_name,
    )
    view_df.createOrReplaceTempView(f"sl_{fact_name}")
    return view_df.drop(FACT_DATE)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension and return it."""
    return _build_dimension(spark, data_dir, "dim_user")


def dim_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the content dimension and return it."""
    return _build_dimension(spark, data_dir, "dim_content")


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device dimension and return it."""
    return _build_dimension(spark, data_dir, "dim_device")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension and return it."""
    return _build_dimension(spark, data_dir, "dim_location")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly time dimension and return it."""
    return _build_dimension(spark, data_dir, "dim_time")


def fact_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the playback session fact with its dimensions and return its slim view."""
    return _build_slim_fact(spark, data_dir, "fact_session")


def fact_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attributed engagement fact with its dimensions and return its slim view."""
    return _build_slim_fact(spark, data_dir, "fact_engagement")


def fact_tile_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tile impression fact with its dimensions and return its slim view."""
    return _build_slim_fact(spark, data_dir, "fact_tile_impression")


def fact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search fact with its dimensions and return its slim view."""
    return _build_slim_fact(spark, data_dir, "fact_search")


def fact_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the notification fact with its dimensions and return its slim view."""
    return _build_slim_fact(spark, data_dir, "fact_notification")


def fact_commerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the commerce fact with its dimensions and return its slim view."""
    return _build_slim_fact(spark, data_dir, "fact_commerce")


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full star schema and return row counts and orphan counts per table."""
    return build_star(spark, data_dir, create_scratch_folder(spark, "gold"))


def gold_kpi_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten KPI products and return their row counts and control totals."""
    return publish_kpis(spark, data_dir, create_scratch_folder(spark, "gold"))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch into silver, incrementally refresh the slot funnel and return it with each row's change type."""
    tables = Dataset(spark, data_dir)
    kinds = [TILE, BROWSE]
    silver = create_scratch_silver(tables, kinds)
    gold = Store(spark, create_scratch_folder(spark, "gold"))
    refresh_slot_funnel(silver, gold)
    counts = F.struct(*FUNNEL_COUNTS)
    before_df = gold.read(SLOT_FUNNEL).select(*FUNNEL_KEY, counts.alias("before"))

    with silver.transaction() as txn:
        merge_batch(txn, tables["bronze_events"], kinds)
    refresh_slot_funnel(silver, gold)

    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") != counts, "updated")
        .otherwise("kept")
    )
    joined_df = lookup_join(
        gold.read(SLOT_FUNNEL), before_df, FUNNEL_KEY, match_nulls=True
    )
    return joined_df.withColumn("change", change_type).drop("before")


def folders_to_gold_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the event files through every layer and return the daily play-source mix."""
    with event_folders(spark, data_dir) as root:
        return run_end_to_end(spark, root, create_scratch_folder(spark, "layers"))
