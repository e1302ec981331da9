"""Streaming ingestion from event topics into bronze tables."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewlake.plans.ingest.landing import to_bronze_rows
from viewlake.sources.broker import Broker
from viewlake.sources.bronze import Bronze
from viewlake.streaming.runner import start_stream

log = logging.getLogger(__name__)

BATCH_ROWS = 10_000
FLUSH_INTERVAL = timedelta(seconds=2)


@dataclass(frozen=True)
class LoadProgress:
    rows: int
    elapsed_seconds: float

    @property
    def rows_per_second(self) -> float:
        return self.rows / self.elapsed_seconds

    def __str__(self) -> str:
        return f"{self.rows:,} rows in {self.elapsed_seconds:.1f} s ({self.rows_per_second:,.0f} rows/s)"


class Loader:
    """Validates each message and appends it to its bronze table, exactly once across restarts.

    ``batch_rows`` limits the messages per batch; ``None`` reads all available messages. ``empty_first``
    truncates the tables, so loading restarts from the earliest offset.
    """

    def __init__(
        self,
        broker: Broker,
        bronze: Bronze,
        batch_rows: int | None = BATCH_ROWS,
        empty_first: bool = False,
    ):
        bronze.create_tables(empty=empty_first)
        self._rows = to_bronze_rows(broker.subscribe(batch_rows))
        self._bronze = bronze
        self._query: StreamingQuery | None = None
        self._landed = 0
        self._started = time.monotonic()

    @property
    def progress(self) -> LoadProgress:
        return LoadProgress(self._landed, time.monotonic() - self._started)

    def start(self, interval: timedelta | None = FLUSH_INTERVAL) -> StreamingQuery:
        """Load the backlog, then return a query that loads a batch of new messages every ``interval``.

        The interval lets messages accumulate. Backlog batches are already full, so they run without waiting.
        If ``interval`` is ``None``, the returned query loads the backlog and terminates.
        """
        if interval is not None:
            self.drain()
        checkpoint = self._bronze.folder / "_checkpoints" / "loader"
        self._query = start_stream(self._rows, checkpoint, self._land, interval)
        return self._query

    def drain(self) -> LoadProgress:
        """Load all available messages and return the progress."""
        self.start(interval=None).awaitTermination()
        return self.progress

    def stop(self) -> LoadProgress:
        """Stop the running query, then flush any remaining messages."""
        if self._query:
            self._query.stop()
        return self.drain()

    def _land(self, batch_df: DataFrame, batch_name: str) -> None:
        self._landed += self._bronze.append(batch_df, load=batch_name)
        log.info("Landed %s", self.progress)
