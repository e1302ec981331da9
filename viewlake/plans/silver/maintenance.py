"""Silver maintenance: merge every five minutes, refresh attribution every six hours, clean up daily at 02:00.

Tasks run sequentially, so they never contend for a table. Run history is recorded in the
store itself, so any scheduler can call `run_due_tasks`, and a restart neither skips nor repeats a task.
"""

from __future__ import annotations

import threading
import time
from datetime import datetime, timedelta, timezone, tzinfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.events import ENGAGEMENT, KINDS
from viewlake.functions.measures import total, totals
from viewlake.functions.times import DAY, EPOCH, HOUR, as_utc, timestamp_literal
from viewlake.operators.frames import labels, union_by_name
from viewlake.plans.silver.attribution import is_source_missing
from viewlake.plans.silver.merge import MERGE_INTERVAL, refresh_attribution, run_merge
from viewlake.plans.silver.retention import clean_up
from viewlake.plans.silver.tables import (
    SilverSnapshot,
    create_missing_tables,
    seed_retention_policy,
)
from viewlake.plans.silver.task_log import (
    CLEANUP,
    MERGE,
    REFRESH,
    TASK_LOG,
    get_last_run_time,
)
from viewlake.sources.bronze import Bronze
from viewlake.sources.store import Store

REFRESH_INTERVAL = 6 * HOUR
CLEANUP_TIME_OF_DAY = 2 * HOUR

_SCHEDULE_START = "schedule-start"


def run_cycle(bronze: Bronze, silver: Store, run_time: datetime) -> None:
    """Run all three tasks in order, whether or not they are due. Safe to rerun after an interruption."""
    _initialize_silver(silver)
    run_merge(bronze, silver, run_time)
    refresh_attribution(silver, run_time)
    clean_up(silver, run_time)


def run_due_tasks(
    bronze: Bronze, silver: Store, now: datetime, zone: tzinfo = timezone.utc
) -> list[str]:
    """Run the merge, then any other tasks that are due, and return the names of the tasks run.

    ``zone`` is the schedule's time zone. After downtime each task runs once, which covers all missed runs.
    """
    _initialize_silver(silver)
    run_merge(bronze, silver, now)
    completed_tasks = [MERGE]
    snapshot = silver.snapshot()
    schedule_start = (
        datetime.fromisoformat(snapshot.marks[_SCHEDULE_START])
        if _SCHEDULE_START in snapshot.marks
        else None
    )
    if _is_due(
        get_last_run_time(snapshot, REFRESH) or schedule_start,
        now,
        zone,
        REFRESH_INTERVAL,
    ):
        refresh_attribution(silver, now)
        completed_tasks.append(REFRESH)
    if _is_due(
        get_last_run_time(snapshot, CLEANUP) or schedule_start,
        now,
        zone,
        DAY,
        CLEANUP_TIME_OF_DAY,
    ):
        clean_up(silver, now)
        completed_tasks.append(CLEANUP)
    return completed_tasks


def get_due_times(
    after: datetime, until: datetime, merge_interval: timedelta = MERGE_INTERVAL
) -> list[datetime]:
    """Return the UTC schedule's run times from ``after`` (exclusive) through the first merge after ``until``."""
    end = until + merge_interval - (until - EPOCH) % merge_interval
    schedules = [
        (merge_interval, EPOCH),
        (REFRESH_INTERVAL, EPOCH),
        (DAY, EPOCH + CLEANUP_TIME_OF_DAY),
    ]
    due_times = {
        origin + i * interval
        for interval, origin in schedules
        for i in range((after - origin) // interval + 1, (end - origin) // interval + 1)
    }
    return sorted(due_times)


def initialize_schedule(silver: Store, now: datetime) -> None:
    """Record the schedule start, so tasks that have never run wait until next due instead of running immediately."""
    with silver.transaction() as txn:
        txn.marks.setdefault(_SCHEDULE_START, as_utc(now).isoformat())


def operate(
    bronze: Bronze,
    silver: Store,
    stop_event: threading.Event,
    interval: timedelta = MERGE_INTERVAL,
    zone: tzinfo = timezone.utc,
) -> None:
    """Call `run_due_tasks` now and at every multiple of ``interval`` until ``stop_event`` is set."""
    interval_seconds = interval.total_seconds()
    while not stop_event.is_set():
        run_due_tasks(bronze, silver, datetime.now(timezone.utc), zone)
        stop_event.wait(interval_seconds - time.time() % interval_seconds)


def build_cycle_report(silver: SilverSnapshot, run_time: datetime) -> DataFrame:
    """Report each table's row changes at ``run_time``, current row count and unattributed engagement count."""
    row_count_dfs = (
        silver[kind.table].selectExpr(
            f"'{kind.label}' as table_name", "1 as final_rows"
        )
        for kind in KINDS
    )
    report_dfs = [
        labels(silver.spark, "table_name", [kind.label for kind in KINDS]),
        silver[TASK_LOG].filter(F.col("run_time") == timestamp_literal(run_time)),
        silver[ENGAGEMENT.table]
        .filter(is_source_missing())
        .selectExpr(f"'{ENGAGEMENT.label}' as table_name", "1 as open"),
        *row_count_dfs,
    ]
    return (
        union_by_name(report_dfs)
        .groupBy("table_name")
        .agg(
            *totals(
                "dropped_rows",
                "updated_rows",
                "inserted_rows",
                "deleted_rows",
                "final_rows",
            ),
            F.when(F.col("table_name") == ENGAGEMENT.label, total("open")).alias(
                "unknown_sources"
            ),
        )
    )


def _initialize_silver(silver: Store) -> None:
    with silver.transaction() as txn:
        create_missing_tables(txn)
        seed_retention_policy(txn)


def _is_due(
    last: datetime | None,
    now: datetime,
    zone: tzinfo,
    every: timedelta,
    offset: timedelta = timedelta(),
) -> bool:
    """Return whether local time has passed a multiple of ``every``, plus ``offset``, since the last run."""

    def get_period_index(timestamp: datetime) -> int:
        local_time = as_utc(timestamp).astimezone(zone).replace(tzinfo=None)
        return (local_time - offset - datetime.min) // every

    return last is None or get_period_index(now) > get_period_index(last)
