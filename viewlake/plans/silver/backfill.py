"""Backfill the typed tables from all of bronze, including late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import ENGAGEMENT, KINDS, EventKind
from viewlake.functions.measures import total, totals
from viewlake.operators.frames import labels, union_by_name
from viewlake.plans.silver.attribution import attribute_full_rows, gather_evidence
from viewlake.plans.silver.merge import (
    initialize_merge_checkpoint,
    settle,
    record_batch_stats,
)
from viewlake.plans.silver.parsing import (
    QUARANTINE_TABLE,
    get_latest_events,
    parse,
    quarantine,
)
from viewlake.plans.silver.tables import (
    SilverSnapshot,
    create_missing_tables,
    seed_retention_policy,
    table_name,
    typed_table,
)
from viewlake.session import cached, run_concurrently
from viewlake.sources.bronze import Bronze
from viewlake.sources.dataset import RETENTION_TABLE
from viewlake.sources.store import Store, Transaction


def create_silver(
    spark: SparkSession, bronze_location: str, silver_location: str
) -> SilverSnapshot:
    """Create the silver layer, backfill it from bronze and return a snapshot for `build_backfill_report`.

    Safe to interrupt and rerun: an existing retention policy and merge checkpoint are left unchanged.
    """
    bronze = Bronze(spark, bronze_location)
    silver = Store(spark, silver_location)
    # Checkpoint first, so a file landing before the backfill is loaded twice (harmless) rather than missed.
    initialize_merge_checkpoint(bronze, silver)
    with silver.transaction() as txn:
        seed_retention_policy(txn)
        backfill(txn, bronze)
    return SilverSnapshot(silver.snapshot())


def backfill(
    txn: Transaction, bronze: Bronze, kinds: Sequence[EventKind] = KINDS
) -> None:
    """Upsert the latest version of every event, overwriting any existing row with the same id.

    Rows without an event id are quarantined. Engagements are loaded last and reattributed from
    searches, notifications and tiles, which must be included in ``kinds`` or already stored.
    """
    create_missing_tables(txn, kinds)
    settle(txn)
    with cached(parse(bronze.read(*kinds), kinds, drop_late=False)) as parsed_df:
        stats_by_kind = record_batch_stats(txn, parsed_df)

        def load_events(kind: EventKind) -> None:
            events_df = get_latest_events(parsed_df, kind)
            if kind is ENGAGEMENT:
                events_df = attribute_full_rows(
                    events_df, gather_evidence(SilverSnapshot(txn))
                )
            if not txn.folders(kind.table):
                txn.append(kind.table, events_df)
                return
            with cached(events_df):
                typed_table(kind).upsert(txn, events_df)

        tasks = [
            partial(load_events, kind)
            for kind in stats_by_kind
            if kind is not ENGAGEMENT
        ]
        run_concurrently(txn.spark, call, [*tasks, partial(quarantine, txn, parsed_df)])
        if ENGAGEMENT in stats_by_kind:
            load_events(ENGAGEMENT)


def build_backfill_report(bronze: Bronze, silver: SilverSnapshot) -> DataFrame:
    """Reconcile each table's bronze row count with its quarantined, superseded and stored row counts."""
    table_names = [kind.label for kind in KINDS]
    silver_dfs = (
        silver[kind.table]
        .filter(F.col("src_offset").isNotNull())
        .selectExpr(f"'{kind.label}' as table_name", "1 as silver_rows", "occurred_at")
        for kind in KINDS
    )
    missing_id_df = silver[QUARANTINE_TABLE].filter(F.col("event_id").isNull())
    report_dfs = [
        labels(silver.spark, "table_name", table_names),
        bronze.read().select(table_name(), F.lit(1).alias("bronze_rows")),
        missing_id_df.select(table_name(), F.col("copies").alias("quarantined_rows")),
        silver[RETENTION_TABLE].select("table_name", "retention_days"),
        *silver_dfs,
    ]
    return (
        union_by_name(report_dfs)
        .filter(F.col("table_name").isin(table_names))
        .groupBy("table_name")
        .agg(
            *totals("bronze_rows", "quarantined_rows"),
            (
                total("bronze_rows") - total("quarantined_rows") - total("silver_rows")
            ).alias("superseded_rows"),
            *totals("silver_rows"),
            (total("silver_rows") - F.count("occurred_at")).alias("undated_rows"),
            F.min("occurred_at").alias("first_occurred_at"),
            F.max("occurred_at").alias("last_occurred_at"),
            F.max("retention_days").alias("retention_days"),
        )
    )
