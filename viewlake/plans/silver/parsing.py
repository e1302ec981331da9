"""Parse bronze rows into typed events and quarantine the invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.events import KINDS, EventKind, is_on_time
from viewlake.functions.times import utc_date
from viewlake.functions.typed_values import with_typed_fields
from viewlake.operators.frames import union_by_name, with_column_evaluated_once
from viewlake.operators.latest import get_latest_records
from viewlake.plans.silver.tables import LOAD_ORDER, with_time_parts
from viewlake.sources.broker import OFFSET_COLUMNS
from viewlake.sources.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA
from viewlake.sources.store import Transaction
from viewlake.sources.upserts import Days

QUARANTINE_TABLE = "quarantine"
_QUARANTINE_SCHEMA = f"{BRONZE_SCHEMA}, event_id string, occurred_at timestamp, reason string, copies bigint, ingested_date date"


def parse(
    bronze_rows: DataFrame,
    kinds: Sequence[EventKind] = KINDS,
    *,
    drop_late: bool,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse rows of the given kinds into the union of their typed fields, with a rejection ``reason`` if invalid.

    Each row is parsed once. Only invalid rows keep their raw JSON, so the result is small enough to
    cache for both `get_latest_events` and `quarantine`. ``carried`` lists extra columns to pass through.
    """
    reason: Column = F.when(F.col("event_id").isNull(), "no_event_id")
    if drop_late:
        reason = reason.when(F.col("occurred_at").isNull(), "no_time").when(
            ~is_on_time("ingested_at"), "late"
        )

    # Use one plan branch per kind: the generated code for all kinds' fields is too large to JIT-compile.
    def parse_kind(kind: EventKind) -> DataFrame:
        topic_df = bronze_rows.filter(F.col("src_topic") == kind.topic).select(
            *BRONZE_COLUMNS, *carried
        )
        validated_df = with_column_evaluated_once(
            with_typed_fields(topic_df, kind.fields), "reason", reason
        )
        return validated_df.withColumn("data", F.expr("if(reason is null, null, data)"))

    return union_by_name(map(parse_kind, kinds))


def get_latest_events(parsed: DataFrame, kind: EventKind) -> DataFrame:
    """Return the latest valid version of each event of one kind, with the columns of its silver table."""
    valid_df = parsed.filter(
        (F.col("src_topic") == kind.topic) & F.col("reason").isNull()
    )
    versions_df = valid_df.withColumnRenamed("ingested_at", "received_at").select(
        *kind.fields, *LOAD_ORDER
    )
    return with_time_parts(get_latest_records(versions_df, ["event_id"], LOAD_ORDER))


def quarantine(
    change: Transaction, parsed: DataFrame, load_days: Days | None = None
) -> None:
    """Deduplicate invalid rows and store them for inspection, with their raw JSON and a ``copies`` count.

    Rows already in the quarantine are skipped. If ``load_days`` is given, that check reads only those partitions.
    """
    change.declare(QUARANTINE_TABLE, _QUARANTINE_SCHEMA, "ingested_date")
    invalid_groups = parsed.filter(F.col("reason").isNotNull()).groupBy(
        *BRONZE_COLUMNS, "event_id", "occurred_at", "reason"
    )
    deduplicated_df = invalid_groups.agg(
        F.count("*").alias("copies"), utc_date("ingested_at").alias("ingested_date")
    )
    change.append(
        QUARANTINE_TABLE,
        deduplicated_df.join(
            change.read(QUARANTINE_TABLE, load_days),
            [*OFFSET_COLUMNS, "ingested_at"],
            "left_anti",
        ),
    )
