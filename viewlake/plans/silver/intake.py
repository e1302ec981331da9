"""Run the bronze load and silver merge together, and trace each message from its topic to its typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.operators.joins import lookup_join
from viewlake.plans.ingest.landing import (
    REJECTED_TABLE,
    quarantine_rejects,
    resume_load,
)
from viewlake.plans.silver.merge import start_merge
from viewlake.plans.silver.parsing import parse
from viewlake.plans.silver.tables import (
    LINEAGE_COLUMNS,
    SilverSnapshot,
    union_event_tables,
    table_name,
)
from viewlake.session import materialize
from viewlake.sources.broker import OFFSET_COLUMNS, FolderBroker
from viewlake.sources.bronze import Bronze, is_imported
from viewlake.sources.store import Store
from viewlake.streaming.runner import start_stream


def run_intake(
    spark: SparkSession, log_location: str, bronze_location: str, silver_location: str
) -> None:
    """Stream new messages into bronze, quarantine invalid ones, and merge the landed rows into silver.

    Publish time is used as the ingestion time, so catching up on a backlog does not mark events as late.
    Each stage has its own checkpoint and can be interrupted at any point.
    """
    bronze = Bronze(spark, bronze_location)
    bronze.create_tables()

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        quarantine_rejects(batch_df, _rejects(bronze))
        resume_load(batch_df, bronze, clock="published_at")

    messages_df = FolderBroker(spark, log_location).subscribe()
    start_stream(
        messages_df, bronze.folder / "_checkpoints" / "intake", ingest_batch, None
    ).awaitTermination()
    start_merge(bronze, Store(spark, silver_location), None).awaitTermination()


def get_message_outcomes(
    spark: SparkSession, log_location: str, bronze_location: str, silver_location: str
) -> DataFrame:
    """Return one row per message: whether it was ``appended`` to bronze, its outcome, and the currently stored event.

    The ``fate`` column is ``current`` if the typed table holds this version of the event, and ``superseded``
    if it was accepted but another took precedence. Otherwise it is the loader's or the merge's rejection reason.
    """
    bronze = Bronze(spark, bronze_location)
    silver = SilverSnapshot(Store(spark, silver_location).snapshot())
    offset_cols = list(OFFSET_COLUMNS)
    messages_df = FolderBroker(spark, log_location).read()
    in_range_df = _filter_to_offset_range(
        bronze.read().withColumn("appended", ~is_imported()), messages_df
    )
    landed_df = parse(in_range_df, drop_late=True, carried=["appended"])
    landed_df = landed_df.groupBy(offset_cols).agg(
        F.bool_or("appended").alias("appended"),
        F.when(F.bool_or(F.isnull("reason")), "superseded")
        .otherwise(F.max_by("reason", "ingested_at"))
        .alias("fate"),
        F.max_by("event_id", "ingested_at").alias("event_id"),
    )
    events_df = union_event_tables(
        silver, "event_id", "occurred_at", "received_at", *LINEAGE_COLUMNS
    )
    current_df = (
        events_df.select("table_name", *LINEAGE_COLUMNS, F.lit("current").alias("won"))
        .dropna()
        .distinct()
    )
    outcomes_df = (
        messages_df.select(*offset_cols, table_name())
        .join(landed_df, offset_cols, "left")
        .join(current_df, ["table_name", *LINEAGE_COLUMNS], "left")
    )
    rejects_snapshot = _rejects(bronze).snapshot()
    if REJECTED_TABLE in rejects_snapshot:
        outcomes_df = outcomes_df.join(
            rejects_snapshot[REJECTED_TABLE].select(*offset_cols, "reason"),
            offset_cols,
            "left",
        )
        outcomes_df = outcomes_df.withColumn("fate", F.coalesce("fate", "reason"))
    return lookup_join(
        outcomes_df, events_df.drop(*LINEAGE_COLUMNS), ["table_name", "event_id"]
    ).selectExpr(
        *offset_cols,
        "appended is true appended",
        "coalesce(won, fate) fate",
        "event_id",
        "occurred_at",
        "received_at",
    )


def _filter_to_offset_range(bronze_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Filter bronze, which has longer retention, to the log's offset ranges (one broadcast row per topic partition)."""
    offset_ranges = messages_df.groupBy(
        F.col("src_topic").alias("_topic"), F.col("src_partition").alias("_partition")
    )
    offset_ranges = materialize(
        offset_ranges.agg(
            F.min("src_offset").alias("_first"), F.max("src_offset").alias("_last")
        )
    )
    is_in_range = F.expr(
        "src_topic = _topic and src_partition = _partition and src_offset between _first and _last"
    )
    return bronze_df.join(F.broadcast(offset_ranges), is_in_range, "left_semi")


def _rejects(bronze: Bronze) -> Store:
    return Store(bronze.spark, str(bronze.folder / "_rejects"))
