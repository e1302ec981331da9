"""Silver table schemas, and helpers to create, import and open the tables.

Besides the event's fields, each row holds the UTC parts of its two timestamps and its lineage: the
``src_partition`` and ``src_offset`` of the source bronze row, which are null for imported history.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import COMMERCE, ENGAGEMENT, JSON, KINDS, TEXT, EventKind
from viewlake.functions.measures import translate
from viewlake.functions.times import utc_time_of_day, utc_date, utc_hour
from viewlake.operators.frames import create_literal_df, union_by_name
from viewlake.operators.sieve import KeyPrefilter
from viewlake.plans.silver.attribution import (
    attribute_full_rows,
    gather_evidence,
    is_source_missing,
)
from viewlake.session import run_concurrently
from viewlake.sources.dataset import RETENTION_SCHEMA, RETENTION_TABLE, Dataset, Tables
from viewlake.sources.store import Snapshot, Store, Transaction
from viewlake.sources.upserts import REVISION, Days, KeyedTable

LINEAGE_COLUMNS = {"src_partition": "int", "src_offset": "bigint"}
# Deduplication order: the version of an event that sorts highest on these columns is current.
LOAD_ORDER = ("received_at", *LINEAGE_COLUMNS)

RETENTION_DAYS = 90
COMMERCE_RETENTION_DAYS = 365

# Metadata key for the evidence dates awaiting an attribution refresh. If absent, all evidence is unprocessed.
UNPROCESSED_EVIDENCE_KEY = "unseen-evidence-days"


class _EngagementTable(KeyedTable):
    """Engagement table in which updates preserve each event's first known play source."""

    def _sieve_for_reading(self, snapshot: Snapshot, days: Days | None) -> KeyPrefilter:
        """Build the key prefilter over all dates, since the known play source may be in any partition."""
        return super()._sieve_for_reading(snapshot, None)

    def _newest(self, snapshot: Snapshot, prefilter: KeyPrefilter) -> DataFrame:
        pending_df = snapshot[self.pending]
        superseded_df = self._matching(
            snapshot[self.name], prefilter.caught_keys(pending_df), "left_semi"
        )
        versions_df = union_by_name(
            [superseded_df.withColumn(REVISION, F.lit(0)), prefilter.caught(pending_df)]
        )
        first_source_df = (
            versions_df.filter(~is_source_missing())
            .groupBy(self.key)
            .agg(F.min_by("play_source", REVISION).alias("known"))
        )
        latest_df = (
            super()
            ._newest(snapshot, prefilter)
            .join(first_source_df.hint("merge"), self.key, "left")
        )
        return latest_df.withColumn(
            "play_source", F.coalesce("known", "play_source")
        ).drop("known")


@cache
def typed_table(kind: EventKind) -> KeyedTable:
    columns = {"event_id": TEXT}
    for prefix in ("occurred", "received"):
        columns |= {
            f"{prefix}_at": "timestamp",
            f"{prefix}_date": "date",
            f"{prefix}_time": TEXT,
            f"{prefix}_hour": "int",
        }
    columns |= {
        name: TEXT if type_ == JSON else type_ for name, type_ in kind.fields.items()
    }
    if kind is ENGAGEMENT:
        columns["play_source"] = TEXT
    schema = ", ".join(
        f"{name} {type_}" for name, type_ in (columns | LINEAGE_COLUMNS).items()
    )
    # Imported rows have no source offset, so any version from bronze takes precedence over them.
    order_by = ("src_offset is not null", *LOAD_ORDER)
    return (_EngagementTable if kind is ENGAGEMENT else KeyedTable)(
        kind.table, schema, "event_id", order_by
    )


class SilverSnapshot(Tables):
    """A silver store snapshot exposing the current row of each event; ``days`` filters the typed tables by date."""

    def __init__(self, snapshot: Snapshot, days: Days | None = None):
        self.spark = snapshot.spark
        self._snapshot = snapshot
        self._days = days

    def __getitem__(self, name: str) -> DataFrame:
        kind = next((kind for kind in KINDS if kind.table == name), None)
        return (
            typed_table(kind).read(self._snapshot, self._days)
            if kind
            else self._snapshot[name]
        )

    def __contains__(self, name: object) -> bool:
        return name in self._snapshot

    def __iter__(self) -> Iterator[str]:
        return iter(self._snapshot)

    def __len__(self) -> int:
        return len(self._snapshot)


def with_time_parts(events_df: DataFrame) -> DataFrame:
    """Add the UTC date, time of day and hour of ``occurred_at`` and ``received_at``."""
    return events_df.withColumns(_time_part_columns())


@cache
def _time_part_columns() -> dict[str, Column]:
    extractors = {"date": utc_date, "time": utc_time_of_day, "hour": utc_hour}
    return {
        f"{prefix}_{name}": extract(f"{prefix}_at")
        for prefix in ("occurred", "received")
        for name, extract in extractors.items()
    }


def union_event_tables(tables: SilverSnapshot | Dataset, *columns: str) -> DataFrame:
    """Union all typed tables, selecting a ``table_name`` label and whichever of ``columns`` each table has."""
    dfs_by_label = dict(
        run_concurrently(
            tables.spark, lambda kind: (kind.label, tables[kind.table]), KINDS
        )
    )
    return union_by_name(
        df.select(
            F.lit(label).alias("table_name"),
            *(name for name in columns if name in df.columns),
        )
        for label, df in dfs_by_label.items()
    )


def table_name() -> Column:
    """Map a row's ``src_topic`` to its target ``table_name``."""
    return translate(
        F.col("src_topic"), {kind.topic: kind.label for kind in KINDS}
    ).alias("table_name")


def with_change_type(
    events_df: DataFrame,
    imported_df: DataFrame,
    join_keys: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Add the ``change`` that bronze loads made relative to ``imported_df``: ``inserted``, ``updated`` or ``kept``."""
    overlap_prefilter = KeyPrefilter.of(
        [events_df.filter(F.col("src_offset").isNotNull()), imported_df],
        join_keys,
        at_least=2,
    )
    joined_df = events_df.join(
        overlap_prefilter.caught_keys(imported_df).withColumn("imported", F.lit(True)),
        list(join_keys),
        "left",
    )
    change_type = (
        F.when(F.col("src_offset").isNull(), "kept")
        .when(F.col("imported"), "updated")
        .otherwise("inserted")
    )
    return joined_df.select(*events_df.columns, change_type.alias("change"))


def create_missing_tables(txn: Transaction, kinds: Sequence[EventKind] = KINDS) -> None:
    """Create the typed tables that are missing."""
    for kind in kinds:
        typed_table(kind).declare(txn)


def seed_retention_policy(txn: Transaction) -> None:
    """Write the default retention policy (enabled, with no previous cleanup) if none exists."""
    if RETENTION_TABLE not in txn:
        days_by_table = {
            kind.label: COMMERCE_RETENTION_DAYS if kind is COMMERCE else RETENTION_DAYS
            for kind in KINDS
        }
        policy_rows = [
            (table, retention_days, None, True)
            for table, retention_days in days_by_table.items()
        ]
        txn.overwrite(
            RETENTION_TABLE, create_literal_df(txn.spark, policy_rows, RETENTION_SCHEMA)
        )


def import_history(
    history: Tables, silver: Store, kinds: Sequence[EventKind] = KINDS
) -> None:
    """Overwrite silver tables with typed historical data, attributing engagement if it has no ``play_source`` column."""
    with silver.transaction() as txn:
        create_missing_tables(txn, kinds)
        txn.marks.pop(UNPROCESSED_EVIDENCE_KEY, None)

        def import_table(kind: EventKind) -> None:
            df = history[kind.table]
            if kind is ENGAGEMENT and "play_source" not in df.columns:
                df = attribute_full_rows(df, gather_evidence(history))
            txn.drop(typed_table(kind).pending)
            txn.drop(kind.table)
            # Add the derived columns after the rebalance to reduce shuffle size.
            df = df.withColumn("occurred_date", utc_date("occurred_at")).hint(
                "rebalance", "occurred_date"
            )
            df = with_time_parts(df).withColumns(
                dict.fromkeys(LINEAGE_COLUMNS, F.lit(None))
            )
            txn.append(kind.table, df, gathered=True)

        run_concurrently(silver.spark, import_table, kinds)


def open_silver(spark: SparkSession, location: str) -> Tables:
    """Open the typed tables from a consistent silver store snapshot, or from a plain `Dataset` folder."""
    snapshot = Store(spark, location).snapshot()
    return SilverSnapshot(snapshot) if snapshot.version else Dataset(spark, location)
