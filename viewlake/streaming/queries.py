"""Entry points that run the streaming jobs against a directory of tables.

Each replays the stored rows in load order, restarting from the checkpoint between time slices, and
returns the job's final output table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from viewlake.events import BROWSE, ENGAGEMENT, TILE, EventKind
from viewlake.functions.times import DAY
from viewlake.plans.silver.attribution import EVIDENCE_KINDS
from viewlake.session import create_scratch_folder
from viewlake.sources.bronze import Bronze
from viewlake.sources.dataset import Dataset
from viewlake.sources.store import Store
from viewlake.streaming.exposures import (
    compact_exposures,
    read_exposures,
    start_exposures,
)
from viewlake.streaming.hourly_engagement import (
    read_hourly_engagement,
    start_hourly_engagement,
)
from viewlake.streaming.play_attribution import (
    read_attributed_engagement,
    start_play_attribution,
)
from viewlake.streaming.replay import Replay
from viewlake.streaming.slot_counts import (
    compact_slot_counts,
    read_slot_counts,
    start_slot_counts,
)
from viewlake.streaming.tile_surface import read_tile_surfaces, start_tile_surface

# Default load-time range per batch. Typed history spans months, while bronze spans days.
HISTORY_REPLAY_INTERVAL = 30 * DAY
BRONZE_REPLAY_INTERVAL = DAY


def _build_replay(
    spark: SparkSession, data_dir: str, slice_interval: timedelta, *kinds: EventKind
) -> Replay:
    tables = Dataset(spark, data_dir)
    unused_columns = ["household_id", "profile_id", "device_id", "location_id"]
    return Replay(
        spark,
        {kind.table: tables[kind.table].drop(*unused_columns) for kind in kinds},
        "received_at",
        slice_interval,
    )


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "live"))


def stream_hourly_engagement(
    spark: SparkSession,
    data_dir: str,
    slice_interval: timedelta = HISTORY_REPLAY_INTERVAL,
) -> DataFrame:
    """Return hourly event, user and session counts per action."""
    # Use a separate session to set one state partition per core without affecting other jobs.
    streaming_spark = spark.newSession()
    streaming_spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    replay = _build_replay(streaming_spark, data_dir, slice_interval, ENGAGEMENT)
    store = _create_scratch_store(spark)
    replay.run(
        lambda streams: start_hourly_engagement(streams[ENGAGEMENT.table], store, None)
    )
    return read_hourly_engagement(store)


def stream_tile_surface(
    spark: SparkSession,
    data_dir: str,
    slice_interval: timedelta = HISTORY_REPLAY_INTERVAL,
) -> DataFrame:
    """Return each tile with the surfaces it was shown on."""
    replay = _build_replay(spark, data_dir, slice_interval, TILE, BROWSE)
    store = _create_scratch_store(spark)
    replay.run(
        lambda streams: start_tile_surface(
            streams[TILE.table], streams[BROWSE.table], store, None
        )
    )
    return read_tile_surfaces(store)


def stream_play_attribution(
    spark: SparkSession,
    data_dir: str,
    slice_interval: timedelta = HISTORY_REPLAY_INTERVAL,
) -> DataFrame:
    """Return each engagement with its play source, attributed using all on-time evidence."""
    replay = _build_replay(spark, data_dir, slice_interval, ENGAGEMENT, *EVIDENCE_KINDS)
    store = _create_scratch_store(spark)
    replay.run(lambda streams: start_play_attribution(streams, store, None))
    return read_attributed_engagement(store)


def stream_exposure_state(
    spark: SparkSession,
    data_dir: str,
    slice_interval: timedelta = HISTORY_REPLAY_INTERVAL,
) -> DataFrame:
    """Return impression and click counts per user and title."""
    replay = _build_replay(spark, data_dir, slice_interval, TILE)
    store = _create_scratch_store(spark)
    replay.run(lambda streams: start_exposures(streams[TILE.table], store, None))
    compact_exposures(store)
    return read_exposures(store)


def stream_corrected_slot_counts(
    spark: SparkSession,
    data_dir: str,
    slice_interval: timedelta = BRONZE_REPLAY_INTERVAL,
) -> DataFrame:
    """Return hourly slot counts from bronze, counting only the latest version of each event."""
    tiles_df = Bronze(spark, Dataset(spark, data_dir).location("bronze_events")).read(
        TILE
    )
    replay = Replay(spark, {TILE.bronze_table: tiles_df}, "ingested_at", slice_interval)
    store = _create_scratch_store(spark)
    replay.run(
        lambda streams: start_slot_counts(streams[TILE.bronze_table], store, None)
    )
    compact_slot_counts(store)
    return read_slot_counts(store)
