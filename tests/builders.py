"""Helpers for building small test inputs and collecting results as plain Python values."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from viewlake.events import KINDS, EventKind
from viewlake.sources.dataset import SCHEMAS

NOON = datetime(2025, 6, 10, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    columns = (column.split() for column in schema.split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[type_]) for name, type_ in columns])
    )


def make_df(
    spark: SparkSession, schema: str, rows: list[tuple] | list[dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def events(spark: SparkSession, kind: EventKind, *rows: dict) -> DataFrame:
    """Build a DataFrame of typed events, defaulting to a single user and session at `NOON`."""
    defaults = {
        "occurred_at": NOON,
        "received_at": NOON,
        "user_id": "u",
        "session_id": "s",
    }
    return make_df(
        spark,
        kind.schema,
        [{"event_id": f"e{n}", **defaults, **row} for n, row in enumerate(rows)],
    )


def make_event_tables(
    spark: SparkSession, rows_by_kind: dict[EventKind, list[dict]]
) -> dict[str, DataFrame]:
    """Build all seven typed event tables with `events`; kinds missing from ``rows_by_kind`` are empty."""
    return {
        kind.table: events(spark, kind, *rows_by_kind.get(kind, [])) for kind in KINDS
    }


def make_bronze_row(
    kind: EventKind,
    offset: int,
    ingested_at: datetime = NOON,
    partition: int = 0,
    **fields,
) -> tuple:
    """Build a bronze row whose event time defaults to `NOON`."""
    payload = json.dumps(
        {"occurred_at": NOON, "user_id": "u", "session_id": "s", **fields},
        default=datetime.isoformat,
    )
    return payload, ingested_at, kind.topic, partition, offset


def bronze_rows(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, SCHEMAS["bronze_events"], list(rows)).coalesce(1)


def write_files(root: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(root)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows, sorted with nulls last. Timestamps are in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = collect_sorted_rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats in {pairs}"
    return dict(pairs)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
