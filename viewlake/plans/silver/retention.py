"""The retention policy for the typed tables and the cleanup that enforces it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import KINDS
from viewlake.functions.measures import total, totals
from viewlake.functions.times import timestamp_literal, utc_date
from viewlake.operators.frames import create_literal_df, union_by_name
from viewlake.plans.silver.merge import settle
from viewlake.plans.silver.parsing import QUARANTINE_TABLE
from viewlake.plans.silver.tables import SilverSnapshot, typed_table
from viewlake.plans.silver.task_log import CLEANUP, TASK_LOG, record_run
from viewlake.session import run_concurrently
from viewlake.sources.dataset import RETENTION_TABLE
from viewlake.sources.store import Store
from viewlake.sources.upserts import compact_partitions

RELEASED_FOLDERS_TABLE = "released_folders"

_LABEL_TO_TABLE = {kind.label: kind.table for kind in KINDS}

# Longer periods keep everything anyway, and would overflow date arithmetic.
_MAX_RETENTION_DAYS = 700_000


def set_policy(silver: Store, policy_df: DataFrame) -> None:
    """Replace the retention policy: ``table_name, retention_days, last_cleanup_ts, enabled``."""
    with silver.transaction() as txn:
        txn.overwrite(RETENTION_TABLE, policy_df)


def get_policy_status(policy_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return the policy with the number of UTC calendar days since each table's last cleanup."""
    days_since_cleanup = F.datediff(
        utc_date(timestamp_literal(run_time)), utc_date("last_cleanup_ts")
    ).cast("long")
    return policy_df.select(
        "table_name",
        "retention_days",
        "last_cleanup_ts",
        days_since_cleanup.alias("days_since_cleanup"),
        "enabled",
    )


def clean_up(silver: Store, run_time: datetime) -> dict[str, int]:
    """Delete expired rows from enabled tables, update ``last_cleanup_ts`` and return deleted row counts per table.

    Rows on the cutoff date or without an event time are retained. Pending merges are compacted first. Expired
    date partitions are then dropped without rewriting retained ones. All tables and the policy commit atomically.
    """
    with silver.transaction() as txn:
        settle(txn, run_time)
        for name in (QUARANTINE_TABLE, TASK_LOG):
            compact_partitions(txn, name)
        policy_df = txn[RETENTION_TABLE]
        cutoff = _cutoff_date(run_time)
        cutoff_rows = (
            policy_df.filter(cutoff.isNotNull())
            .select("table_name", F.unix_date(cutoff))
            .collect()
        )
        cutoffs = {
            label: day for label, day in cutoff_rows if _LABEL_TO_TABLE[label] in txn
        }

        def drop_expired_partitions(label: str) -> int:
            table = _LABEL_TO_TABLE[label]
            expired_days = {
                day
                for day in txn.partitions(table)
                if day is not None and day < cutoffs[label]
            }
            expired_df = txn.read(table, expired_days)
            txn.drop(table, expired_days)
            return expired_df.count() if expired_days else 0

        deleted_counts = dict(
            zip(
                cutoffs,
                run_concurrently(silver.spark, drop_expired_partitions, cutoffs),
            )
        )
        last_cleanup_ts = F.when(
            cutoff.isNotNull(), timestamp_literal(run_time)
        ).otherwise(F.col("last_cleanup_ts"))
        txn.overwrite(
            RETENTION_TABLE, policy_df.withColumn("last_cleanup_ts", last_cleanup_ts)
        )
        record_run(
            txn,
            CLEANUP,
            run_time,
            {label: {"deleted_rows": count} for label, count in deleted_counts.items()},
        )
    return deleted_counts


def release_storage(
    spark: SparkSession, silver_location: str, run_time: datetime
) -> DataFrame:
    """Run `clean_up`, record unused folders in `RELEASED_FOLDERS_TABLE`, and audit the remaining storage.

    Returns, per typed table and date, the row count before cleanup, whether the date expired, and the row
    count still in the table's files, including superseded versions that are not visible to readers.
    """
    silver = Store(spark, silver_location)
    snapshot_before = SilverSnapshot(silver.snapshot())
    clean_up(silver, run_time)
    with silver.transaction() as txn:
        released_folders = [(folder,) for folder in silver.unused_folders()]
        txn.overwrite(
            RELEASED_FOLDERS_TABLE,
            create_literal_df(spark, released_folders, "folder string"),
        )

    snapshot_after = silver.snapshot()
    row_dates_df = union_by_name(
        df.selectExpr(
            f"'{kind.label}' as table_name", "occurred_date", f"1 as {count_column}"
        )
        for kind in KINDS
        for count_column, df in (
            ("rows_before", snapshot_before[kind.table]),
            *(
                ("rows_on_storage", snapshot_after[name])
                for name in (kind.table, typed_table(kind).pending)
            ),
        )
    )
    counts_df = row_dates_df.groupBy("table_name", "occurred_date").agg(
        *totals("rows_before", "rows_on_storage")
    )
    is_expired = (
        (F.col("occurred_date") < _cutoff_date(run_time))
        .eqNullSafe(True)
        .alias("released")
    )
    audit_df = counts_df.join(snapshot_after[RETENTION_TABLE], "table_name", "left")
    return audit_df.select(
        "table_name", "occurred_date", "rows_before", is_expired, "rows_on_storage"
    )


def build_cleanup_report(silver: SilverSnapshot, run_time: datetime) -> DataFrame:
    """Report, per table in the policy, how many rows the cleanup at ``run_time`` deleted and how many remain."""
    retained_dfs = (
        silver[table].selectExpr(
            f"'{label}' as table_name", "1 as kept", "occurred_date"
        )
        for label, table in _LABEL_TO_TABLE.items()
        if table in silver
    )
    task_log_df = (
        silver[TASK_LOG]
        .filter(F.col("run_time") == timestamp_literal(run_time))
        .select("table_name", "deleted_rows")
    )
    policy_df = silver[RETENTION_TABLE].filter(_is_typed_table())
    counts_df = (
        union_by_name([policy_df.select("table_name"), task_log_df, *retained_dfs])
        .groupBy("table_name")
        .agg(
            total("deleted_rows").alias("rows_deleted"),
            total("kept").alias("rows_kept"),
            F.min("occurred_date").alias("oldest_kept_date"),
        )
    )
    return policy_df.join(counts_df, "table_name").select(
        "table_name",
        _cutoff_date(run_time).alias("cutoff_date"),
        *counts_df.columns[1:],
        "last_cleanup_ts",
    )


def _is_typed_table() -> Column:
    return F.col("table_name").isin(list(_LABEL_TO_TABLE))


def _cutoff_date(run_time: datetime) -> Column:
    """Return the oldest date that a policy row retains, or null if cleanup does not apply to its table."""
    retention_days = F.expr(
        f"int(greatest(least(retention_days, {_MAX_RETENTION_DAYS}), -{_MAX_RETENTION_DAYS}))"
    )
    policy_applies = (
        _is_typed_table() & F.col("enabled") & F.col("retention_days").isNotNull()
    )
    return F.when(
        policy_applies,
        F.date_sub(utc_date(timestamp_literal(run_time)), retention_days),
    )
