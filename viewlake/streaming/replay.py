"""Replay of historical data through a streaming job, for example to backfill its tables before going live."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions.times import EPOCH, units_since_epoch
from viewlake.session import apply_required_settings, run_concurrently, temporary_folder
from viewlake.sources.files import FILE_STREAM_OPTIONS, Location


class Replay(ExitStack):
    """Partitions tables by their ``clock`` column into time slices of length ``every``, and releases them in order.

    Rows are not modified. All tables share the same slice boundaries, so their streams stay aligned.
    A replay is single-use: its slices are deleted when the ``with`` block or iteration ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        clock: str,
        every: timedelta,
    ):
        super().__init__()
        apply_required_settings(spark)
        self._spark = spark
        self._tables = tables
        self._folder = Location(
            spark, self.enter_context(temporary_folder(spark, "replay"))
        )

        def stage_slices(name: str) -> list[tuple[datetime, str, Location]]:
            staging_dir = self._folder / "held" / name
            Location(spark, self.location(name)).make_folder()
            tables[name].withColumn(
                "slice", units_since_epoch(clock, every)
            ).write.partitionBy("slice").parquet(str(staging_dir))
            return [
                (EPOCH + int(slice_dir.name.partition("=")[2]) * every, name, slice_dir)
                for slice_dir in staging_dir.children("*=*")
            ]

        self._held = [
            staged_slice
            for table_slices in run_concurrently(spark, stage_slices, tables)
            for staged_slice in table_slices
        ]
        self.starts = sorted({start for start, _, _ in self._held})

    def location(self, name: str) -> str:
        """Return the source directory that a table's slices are released into."""
        return str(self._folder / "released" / name)

    def stream(self, name: str) -> DataFrame:
        reader = self._spark.readStream.schema(self._tables[name].schema).options(
            **FILE_STREAM_OPTIONS
        )
        return reader.parquet(self.location(name))

    def release_before(self, cutoff: datetime) -> None:
        """Move the staged slices that start before ``cutoff`` into the source directories."""
        for start, name, slice_dir in self._held:
            if start < cutoff:
                slice_dir.move_to(
                    self._folder / "released" / name / slice_dir.name.replace("=", "-")
                )
        self._held = [
            staged_slice for staged_slice in self._held if staged_slice[0] >= cutoff
        ]

    def __iter__(self) -> Iterator[datetime]:
        """Release each non-empty slice in order and yield its start time."""
        with self:
            for start in self.starts:
                self.release_before(start + timedelta.resolution)
                yield start

    def run(
        self, start_query: Callable[[Mapping[str, DataFrame]], StreamingQuery]
    ) -> None:
        """After releasing each slice, call ``start_query`` on the streams and wait for it to process the available data."""
        streams = {name: self.stream(name) for name in self._tables}
        with self:
            for _ in self if self.starts else [None]:
                start_query(streams).awaitTermination()
