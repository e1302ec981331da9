"""The bronze layer: append-only tables of raw JSON with source offsets and ingestion time."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import KINDS, EventKind
from viewlake.functions.measures import translate
from viewlake.session import apply_required_settings
from viewlake.sources.files import FILE_STREAM_OPTIONS, Location

BRONZE_COLUMNS = ("data", "ingested_at", "src_topic", "src_partition", "src_offset")
BRONZE_SCHEMA = "data string, ingested_at timestamp, src_topic string, src_partition int, src_offset bigint"

# Fallback table for imported rows from unknown topics. The loaders never write such rows.
OTHER_TABLE = "OTHER_RAW"
# Load name for rows imported from an external source.
IMPORTED_LOAD = "imported"


def bronze_table() -> Column:
    """Map a row's ``src_topic`` to its bronze table name."""
    table_name = translate(
        F.col("src_topic"), {kind.topic: kind.bronze_table for kind in KINDS}
    )
    return F.coalesce(table_name, F.lit(OTHER_TABLE))


def is_imported() -> Column:
    """Return whether a row from `Bronze.read` belongs to `IMPORTED_LOAD`."""
    return F.element_at(F.split("_metadata.file_path", "/"), -2) == IMPORTED_LOAD


class Bronze:
    """Bronze tables stored as plain Parquet in ``<location>/<bronze table>/<load>/``, so any tool can read or stream them.

    For reads, the location can be any Parquet file or folder with the five bronze columns.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Location(spark, location)
        apply_required_settings(spark)

    @property
    def generation(self) -> int:
        """The number of times the tables have been reset."""
        latest_folder = (self._root / "_generations").last_descendant("[0-9]*")
        return int(latest_folder.name) if latest_folder else 0

    @property
    def folder(self) -> Location:
        return self._folder_of(self.generation)

    def _folder_of(self, generation: int) -> Location:
        return (
            self._root / "_generations" / f"{generation:06d}"
            if generation
            else self._root
        )

    def create_tables(self, empty: bool = False) -> None:
        """Create any missing tables.

        ``empty`` starts a new generation in a new folder, which also resets the loaders' checkpoints.
        Files from earlier generations are no longer read, but must be deleted separately.
        """
        folder = self._folder_of(self.generation + empty)
        for kind in KINDS:
            (folder / kind.bronze_table).make_folder()

    def read(self, *kinds: EventKind) -> DataFrame:
        """Read the tables for the given event kinds, or all tables if none are given."""
        folder = self.folder
        table_paths = [folder / kind.bronze_table for kind in kinds]
        paths = (
            table_paths
            if table_paths and all(path.exists() for path in table_paths)
            else [folder]
        )
        df = self.spark.read.schema(BRONZE_SCHEMA).parquet(
            *map(str, paths), recursiveFileLookup=True
        )
        return (
            df.filter(F.col("src_topic").isin([kind.topic for kind in kinds]))
            if kinds
            else df
        )

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read all tables as one stream, so a micro-batch contains both events and their attribution evidence."""
        reader = self.spark.readStream.schema(BRONZE_SCHEMA).options(
            **FILE_STREAM_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(str(self.folder))

    def append(self, df: DataFrame, load: str | None = None) -> int:
        """Append rows to their tables in one pass without a shuffle, and return the row count.

        Each table's rows are committed with a single rename, at most once per ``load`` name. Named loads
        are therefore idempotent: retrying after a failure completes the load without duplicating rows.
        """
        folder = self.folder
        load = load or uuid.uuid4().hex
        with folder.draft() as staging_folder:
            staged_load = staging_folder / load
            df.select(*BRONZE_COLUMNS, bronze_table().alias("table")).write.parquet(
                str(staged_load), partitionBy="table"
            )
            row_count = (
                self.spark.read.schema(BRONZE_SCHEMA).parquet(str(staged_load)).count()
            )
            for partition in staged_load.children("table=*"):
                target = folder / partition.name.removeprefix("table=") / load
                if not target.exists():
                    partition.move_to(target)
        return row_count
