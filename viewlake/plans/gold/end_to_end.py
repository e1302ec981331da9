"""End-to-end pipeline from event folders through topics, bronze and silver to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.plans.gold.star import write_star
from viewlake.plans.ingest.publish import publish_folders
from viewlake.plans.kpis.audience import play_source_mix
from viewlake.plans.silver.backfill import create_silver
from viewlake.sources.broker import BULK_SEGMENT_ROWS, FolderBroker
from viewlake.sources.bronze import Bronze
from viewlake.sources.store import Store
from viewlake.streaming.loader import Loader


def run_end_to_end(spark: SparkSession, root: str, output_root: str) -> DataFrame:
    """Process the event files under ``root`` through every layer and return the daily play-source mix.

    The layers are written to ``topics``, ``bronze``, ``silver`` and ``gold`` under ``output_root``.
    Each stage is idempotent: it either skips completed work or fully overwrites its output, so the job
    can be rerun after an interruption at any point.
    """
    topics_path, bronze_path, silver_path, gold_path = (
        f"{output_root}/{layer}" for layer in ("topics", "bronze", "silver", "gold")
    )
    broker = FolderBroker(spark, topics_path, BULK_SEGMENT_ROWS)
    gold = Store(spark, gold_path)
    publish_folders(spark, root, broker)
    # A single batch shares one ingestion timestamp, so offsets determine the latest version of an event.
    Loader(broker, Bronze(spark, bronze_path), batch_rows=None).drain()
    write_star(create_silver(spark, bronze_path, silver_path), gold)
    return play_source_mix(gold.read("fact_engagement"))
