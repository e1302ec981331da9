"""Running impression counts per user and title, for frequency capping.

The counts never expire, so the state is about as large as the tile table: too large for a state store
or to rewrite on every batch. Each batch therefore appends partial counts, which are periodically merged
into the base table, one row per user-title pair. `read_exposures` always returns up-to-date counts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.events import is_on_time
from viewlake.functions.keys import pair_key
from viewlake.functions.measures import totals
from viewlake.sources.store import Snapshot, Store, Transaction
from viewlake.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    MAINTENANCE_INTERVAL_BATCHES,
    start_stream_to_store,
)

EXPOSURES = "exposures"
PENDING_EXPOSURES = "unfolded_exposures"

_KEY_COLUMNS = ["user_id", "content_id"]


def start_exposures(
    tiles_df: DataFrame,
    store: Store,
    interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    fold_every: int = MAINTENANCE_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Start a stream that counts on-time tile impressions per user and title. Input may arrive in any order."""
    impressions_df = (
        tiles_df.filter(is_on_time())
        .dropna(subset=_KEY_COLUMNS)
        .selectExpr(
            *_KEY_COLUMNS,
            "1L as exposures",
            "bigint(clicked) as clicks",
            "occurred_at as first_seen_at",
            "occurred_at as last_seen_at",
            "if(clicked, occurred_at, null) as last_click_at",
        )
    )

    def append_counts(change: Transaction, batch_df: DataFrame) -> None:
        change.append(PENDING_EXPOSURES, _aggregate_by_pair(batch_df))

    with store.transaction() as txn:
        schema = _aggregate_by_pair(impressions_df).schema
        txn.declare(EXPOSURES, schema)
        txn.declare(PENDING_EXPOSURES, schema)
    return start_stream_to_store(
        impressions_df,
        store,
        EXPOSURES,
        append_counts,
        interval,
        upkeep=_merge_pending,
        upkeep_every=fold_every,
    )


def read_exposures(store: Store) -> DataFrame:
    """Return one row per user-title pair, including pending batches. Key filters are pushed down to the scans."""
    return _read_current(store.snapshot())


def compact_exposures(store: Store) -> None:
    """Merge pending batches into the base table immediately, for example after the stream has stopped."""
    with store.transaction() as txn:
        _merge_pending(txn)


def _merge_pending(change: Transaction) -> None:
    if change.folders(PENDING_EXPOSURES):
        change.replace(EXPOSURES, None, _read_current(change))
        change.drop(PENDING_EXPOSURES)


def _read_current(snapshot: Snapshot) -> DataFrame:
    return (
        _aggregate_by_pair(snapshot[EXPOSURES].unionByName(snapshot[PENDING_EXPOSURES]))
        if snapshot.folders(PENDING_EXPOSURES)
        else snapshot[EXPOSURES]
    )


def _aggregate_by_pair(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*_KEY_COLUMNS).agg(
        pair_key(*_KEY_COLUMNS).alias("pair_sk"),
        *totals("exposures", "clicks"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.max("last_click_at").alias("last_click_at"),
    )
