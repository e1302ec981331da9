"""Audit log of silver task runs. Entries are committed in the same transaction as the task's writes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from viewlake.functions.times import as_utc
from viewlake.operators.frames import create_literal_df
from viewlake.sources.store import Snapshot, Transaction

TASK_LOG = "task_log"
MERGE = "merge"
REFRESH = "attribution_refresh"
SETTLE = "settle"
CLEANUP = "retention_cleanup"

COUNT_COLUMNS = (
    "accepted_rows",
    "dropped_rows",
    "updated_rows",
    "inserted_rows",
    "attributed_rows",
    "deleted_rows",
)
_SCHEMA = "run_time timestamp, task string, table_name string, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)


def record_run(
    txn: Transaction,
    task: str,
    run_time: datetime,
    counts_by_table: Mapping[str, Mapping[str, int]],
) -> None:
    """Log one row per table with its `COUNT_COLUMNS`; missing counts default to 0."""
    run_time = as_utc(run_time)
    rows = [
        (run_time, task, table, *(counts.get(name, 0) for name in COUNT_COLUMNS))
        for table, counts in counts_by_table.items()
    ]
    txn.declare(TASK_LOG, _SCHEMA)
    txn.append(TASK_LOG, create_literal_df(txn.spark, rows, _SCHEMA))
    txn.marks[f"last-{task}"] = run_time.isoformat()


def get_last_run_time(silver: Snapshot, task: str) -> datetime | None:
    last_run_iso = silver.marks.get(f"last-{task}")
    return datetime.fromisoformat(last_run_iso) if last_run_iso else None
