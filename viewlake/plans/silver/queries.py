"""Entry points that run the silver jobs on a dataset folder. All writes go to a new scratch store."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import (
    BROWSE,
    COMMERCE,
    ENGAGEMENT,
    KINDS,
    NOTIFICATION,
    SEARCH,
    SESSION,
    TILE,
    EventKind,
)
from viewlake.functions.times import HOUR, to_micros
from viewlake.plans.silver import attribution, maintenance, retention, views
from viewlake.plans.silver.backfill import (
    backfill,
    build_backfill_report,
    create_silver,
)
from viewlake.plans.silver.intake import get_message_outcomes, run_intake
from viewlake.plans.silver.merge import (
    MERGE_INTERVAL,
    merge_batch,
    refresh_attribution,
    start_merge,
)
from viewlake.plans.silver.parsing import QUARANTINE_TABLE, parse, quarantine
from viewlake.plans.silver.recovery import recover_late_rows, build_recovery_report
from viewlake.plans.silver.tables import (
    LINEAGE_COLUMNS,
    SilverSnapshot,
    union_event_tables,
    import_history,
    with_change_type,
)
from viewlake.plans.silver.task_log import TASK_LOG
from viewlake.session import run_concurrently, create_scratch_folder
from viewlake.sources.broker import BULK_SEGMENT_ROWS, OFFSET_COLUMNS, FolderBroker
from viewlake.sources.bronze import IMPORTED_LOAD, Bronze
from viewlake.sources.dataset import RETENTION_TABLE, Dataset
from viewlake.sources.store import Store
from viewlake.streaming.replay import Replay

# Default run times, fixed so that results can be reproduced.
RUN_TIME = datetime(2025, 6, 19, 2, tzinfo=timezone.utc)
CYCLE_RUN_TIME = datetime(2025, 6, 22, 2, tzinfo=timezone.utc)

# Replaying three days at the live five-minute interval would take 864 merges.
REPLAY_MERGE_INTERVAL = 6 * HOUR

_ENGAGEMENT_AND_EVIDENCE = (*attribution.EVIDENCE_KINDS, ENGAGEMENT)


def create_scratch_silver(tables: Dataset, imported: Sequence[EventKind] = ()) -> Store:
    """Create a scratch silver store seeded with copies of the typed tables for the ``imported`` kinds."""
    silver = Store(tables.spark, create_scratch_folder(tables.spark, "silver"))
    import_history(tables, silver, imported)
    return silver


def _read_current_silver(silver: Store) -> SilverSnapshot:
    return SilverSnapshot(silver.snapshot())


def _bronze(tables: Dataset) -> Bronze:
    return Bronze(tables.spark, tables.location("bronze_events"))


def _backfill_table(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    tables = Dataset(spark, data_dir)
    silver = create_scratch_silver(tables)
    with silver.transaction() as txn:
        backfill(
            txn,
            _bronze(tables),
            _ENGAGEMENT_AND_EVIDENCE if kind is ENGAGEMENT else [kind],
        )
    return _read_current_silver(silver)[kind.table].drop(*LINEAGE_COLUMNS)


def silver_backfill_stream_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the playback session table from bronze and return it."""
    return _backfill_table(spark, data_dir, SESSION)


def silver_backfill_search_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the search event table from bronze and return it."""
    return _backfill_table(spark, data_dir, SEARCH)


def silver_backfill_browse_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the browse event table from bronze and return it."""
    return _backfill_table(spark, data_dir, BROWSE)


def silver_backfill_tile_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tile impression table from bronze and return it."""
    return _backfill_table(spark, data_dir, TILE)


def silver_backfill_commerce_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the commerce (checkout and billing) event table from bronze and return it."""
    return _backfill_table(spark, data_dir, COMMERCE)


def silver_backfill_notification_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the notification event table from bronze and return it."""
    return _backfill_table(spark, data_dir, NOTIFICATION)


def silver_backfill_engagement_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the engagement table and its attribution evidence from bronze and return the attributed table."""
    return _backfill_table(spark, data_dir, ENGAGEMENT)


def silver_backfill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the whole silver layer from bronze and return the backfill report."""
    bronze_location = Dataset(spark, data_dir).location("bronze_events")
    return build_backfill_report(
        Bronze(spark, bronze_location),
        create_silver(spark, bronze_location, create_scratch_folder(spark, "silver")),
    )


def silver_upsert_tile_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze rows into the existing tile impressions and return each row with its change type."""
    tables = Dataset(spark, data_dir)
    silver = create_scratch_silver(tables, [TILE])
    with silver.transaction() as txn:
        backfill(txn, _bronze(tables), [TILE])
    impressions_df = with_change_type(
        _read_current_silver(silver)[TILE.table], tables[TILE.table]
    )
    return impressions_df.drop(
        "occurred_time",
        "occurred_hour",
        "received_date",
        "received_time",
        "received_hour",
        *LINEAGE_COLUMNS,
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into the seven typed tables and return every event with its change type."""
    tables = Dataset(spark, data_dir)
    silver = create_scratch_silver(tables, KINDS)
    start_merge(_bronze(tables), silver, interval=None).awaitTermination()
    output_columns = ["event_id", "occurred_at", "received_at", "user_id", "session_id"]
    merged_df = union_event_tables(
        _read_current_silver(silver), *output_columns, "src_offset"
    )
    imported_df = union_event_tables(tables, "event_id")
    return with_change_type(merged_df, imported_df, ["table_name", "event_id"]).drop(
        "src_offset"
    )


def silver_merge_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement table after one merge, which attributes only incoming rows without a play source."""
    tables = Dataset(spark, data_dir)
    silver = create_scratch_silver(tables, _ENGAGEMENT_AND_EVIDENCE)
    with silver.transaction() as txn:
        merge_batch(txn, tables["bronze_events"], _ENGAGEMENT_AND_EVIDENCE)
    output_columns = [
        "event_id",
        "occurred_at",
        "user_id",
        "content_id",
        "action",
        "playhead_sec",
        "play_source",
    ]
    return with_change_type(
        _read_current_silver(silver)[ENGAGEMENT.table], tables[ENGAGEMENT.table]
    ).select(*output_columns, "change")


def play_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every engagement event with its evidence flags and the resulting play source."""
    tables = Dataset(spark, data_dir)
    flagged_df = attribution.with_evidence_flags(
        tables[ENGAGEMENT.table], attribution.gather_evidence(tables)
    )
    return flagged_df.select(
        "event_id",
        *attribution.FLAG_TO_SOURCE,
        attribution.source_from_flags().alias("play_source"),
    )


def attribution_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each engagement event's play source at merge time and after a refresh over all evidence."""
    tables = Dataset(spark, data_dir)
    evidence = attribution.gather_evidence(tables)
    attributed_df = attribution.attribute_full_rows(
        tables[ENGAGEMENT.table], evidence, MERGE_INTERVAL
    )
    silver = create_scratch_silver(tables)
    import_history({ENGAGEMENT.table: attributed_df}, silver, [ENGAGEMENT])

    initial_df = _read_current_silver(silver)[ENGAGEMENT.table].selectExpr(
        "event_id", "play_source as first_source"
    )
    refresh_attribution(silver, run_time, tables)
    refreshed_df = _read_current_silver(silver)[ENGAGEMENT.table].select(
        "event_id", "play_source"
    )
    return initial_df.join(refreshed_df, "event_id").withColumn(
        "upgraded", F.expr("first_source != play_source")
    )


def late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that the merge rejects and return them with their reason and ingestion lag."""
    tables = Dataset(spark, data_dir)
    silver = create_scratch_silver(tables)
    with silver.transaction() as txn:
        quarantine(txn, parse(tables["bronze_events"], drop_late=True))
    lag_expr = "bigint(floor((unix_micros(ingested_at) - unix_micros(occurred_at)) * 0.000001BD)) as lag_seconds"
    return silver.read(QUARANTINE_TABLE).selectExpr(
        *OFFSET_COLUMNS, "ingested_at", "event_id", "occurred_at", "reason", lag_expr
    )


def silver_late_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze, recover the rows rejected as late, and report the outcome for each."""
    tables = Dataset(spark, data_dir)
    silver = create_scratch_silver(tables, KINDS)
    start_merge(_bronze(tables), silver, interval=None).awaitTermination()
    recover_late_rows(silver)
    return build_recovery_report(_read_current_silver(silver))


def topics_to_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader and the merge on copies of all three layers and return each message's outcome."""
    tables = Dataset(spark, data_dir)
    broker_location = create_scratch_folder(spark, "topics")
    bronze_location = create_scratch_folder(spark, "bronze")
    copy_tasks = [
        partial(create_scratch_silver, tables, KINDS),
        partial(
            FolderBroker(spark, broker_location, BULK_SEGMENT_ROWS).restore,
            tables["topic_messages"],
        ),
        partial(
            Bronze(spark, bronze_location).append,
            tables["bronze_events"],
            load=IMPORTED_LOAD,
        ),
    ]
    silver, *_ = run_concurrently(spark, call, copy_tasks)
    locations = broker_location, bronze_location, str(silver.root)
    run_intake(spark, *locations)
    return get_message_outcomes(spark, *locations)


def retention_cleanup(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply the retention policy to copies of the typed tables and report deleted and retained row counts."""
    silver = _create_silver_with_policy(Dataset(spark, data_dir))
    retention.clean_up(silver, run_time)
    return retention.build_cleanup_report(_read_current_silver(silver), run_time)


def retention_storage_release(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Release expired partition folders in copies of the typed tables and count the rows still stored per date."""
    return retention.release_storage(
        spark, str(_create_silver_with_policy(Dataset(spark, data_dir)).root), run_time
    )


def silver_maintenance_cycle(
    spark: SparkSession, data_dir: str, run_time: datetime = CYCLE_RUN_TIME
) -> DataFrame:
    """Run the merge, attribution refresh and retention cleanup, and report the effect on each table."""
    tables = Dataset(spark, data_dir)
    silver = _create_silver_with_policy(tables)
    maintenance.run_cycle(_bronze(tables), silver, run_time)
    return maintenance.build_cycle_report(_read_current_silver(silver), run_time)


def silver_scheduled_tasks(
    spark: SparkSession,
    data_dir: str,
    merge_interval: timedelta = REPLAY_MERGE_INTERVAL,
) -> DataFrame:
    """Run the scheduled silver tasks over a bronze replay and return the task log: one row per run, task and table.

    Whenever a task is due, the bronze rows ingested up to that time are released and the service
    restarts, using only the state persisted in the store.
    """
    tables = Dataset(spark, data_dir)
    silver = _create_silver_with_policy(tables)
    step = timedelta(
        microseconds=math.gcd(
            to_micros(merge_interval), to_micros(maintenance.CLEANUP_TIME_OF_DAY)
        )
    )
    with Replay(
        spark, {"bronze": tables["bronze_events"]}, "ingested_at", step
    ) as replay:
        first_start = min(replay.starts, default=RUN_TIME)
        last_start = max(replay.starts, default=RUN_TIME)
        maintenance.initialize_schedule(silver, first_start)
        for now in maintenance.get_due_times(first_start, last_start, merge_interval):
            replay.release_before(now)
            maintenance.run_due_tasks(
                Bronze(spark, replay.location("bronze")), silver, now
            )
    return silver.read(TASK_LOG)


def _create_silver_with_policy(tables: Dataset) -> Store:
    silver = create_scratch_silver(tables, KINDS)
    retention.set_policy(silver, tables[RETENTION_TABLE])
    return silver


def session_friction_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return startup and rebuffering metrics for sessions with a join time."""
    return views.session_friction_inputs(Dataset(spark, data_dir)[SESSION.table])


def exposure_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's impressions of each title in event time order."""
    return views.exposure_sequence(Dataset(spark, data_dir)[TILE.table])


def hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and sessions per hour, action and play source."""
    return views.hourly_engagement(
        attribution.attributed_engagement(Dataset(spark, data_dir))
    )


def late_arrivals(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the daily percentage of late-arriving engagement and search events for the last week."""
    tables = Dataset(spark, data_dir)
    return views.late_arrivals(tables[ENGAGEMENT.table], tables[SEARCH.table], run_time)


def retention_status(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each table's retention policy and the number of days since its last cleanup."""
    return retention.get_policy_status(
        Dataset(spark, data_dir)[RETENTION_TABLE], run_time
    )
