"""Publish the KPI products and register the gold tables as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.functions.keys import register_key_functions
from viewlake.functions.times import utc_date
from viewlake.operators.frames import union_by_name
from viewlake.plans.gold.star import register_slim_views
from viewlake.plans.kpis.discovery import micro_intent, slot_quality
from viewlake.plans.kpis.products import Kpis
from viewlake.plans.silver.tables import open_silver
from viewlake.session import materialize, run_concurrently
from viewlake.sources.store import Snapshot, Store

# Maps each product to its control total column, used to reconcile the product with its inputs.
CONTROL_COLUMNS = {
    "friction_adjusted_cvr": "impressions",
    "notification_to_play": "notif_sent",
    "slot_quality": None,
    "discovery_funnel": "impressions",
    "exposure_decay": "impressions",
    "play_source_mix": "plays",
    "time_to_value": "touched_users",
    "friction_heatmap": "sessions",
    "renewal_cohort": "cohort_size_or_obs",
    "micro_intent": "impressions",
}
# Products at slot-day or slot-hour grain. The others have only a few rows per day, or no date column.
DAY_PARTITIONED_PRODUCTS = ("discovery_funnel", "micro_intent", "friction_adjusted_cvr")


def publish_kpis(
    spark: SparkSession, silver_location: str, gold_location: str
) -> DataFrame:
    """Build all ten products from a single silver snapshot and atomically overwrite the published tables.

    Returns each product's row count and control total, read back from the published tables.
    """
    kpis = Kpis(open_silver(spark, silver_location)).sharing_pairs()
    gold = Store(spark, gold_location)
    daily_cells_df = materialize(kpis.daily_cells())
    rollup_builders = {"micro_intent": micro_intent, "slot_quality": slot_quality}

    with gold.transaction() as txn:

        def publish_product(product: str) -> None:
            df = (
                rollup_builders[product](daily_cells_df)
                if product in rollup_builders
                else getattr(kpis, product)()
            )
            if "hr" in df.columns:
                df = df.withColumn("day_date", utc_date("hr"))
            txn.overwrite(
                product, df, "day_date" if product in DAY_PARTITIONED_PRODUCTS else None
            )

        run_concurrently(spark, publish_product, CONTROL_COLUMNS)

    snapshot = gold.snapshot()
    register_gold_views(snapshot)
    return union_by_name(
        snapshot[product].selectExpr(
            f"'{product}' as product",
            "count(*) as row_count",
            f"{f'coalesce(sum({column}), 0)' if column else 'bigint(null)'} as control_total",
        )
        for product, column in CONTROL_COLUMNS.items()
    )


def register_gold_views(gold: Snapshot) -> None:
    """Register the tables of a gold snapshot as temporary views in the current session.

    Each table gets a view with the same name, and each product and fact also gets a slim ``sl_`` view.
    The surrogate key helpers are registered as the SQL functions ``sk_text``, ``sk_pair`` and ``sk_hour``.
    """
    register_key_functions(gold.spark)
    for name, df in gold.items():
        df.createOrReplaceTempView(name)
        if name in CONTROL_COLUMNS:
            df.createOrReplaceTempView(f"sl_{name}")
    register_slim_views(gold)
