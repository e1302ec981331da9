"""A folder of plain Parquet tables, read with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from viewlake.events import KINDS
from viewlake.session import apply_required_settings
from viewlake.sources.broker import MESSAGE_SCHEMA
from viewlake.sources.bronze import BRONZE_SCHEMA

Tables = Mapping[str, DataFrame]

RETENTION_TABLE = "retention_config"
RETENTION_SCHEMA = "table_name string, retention_days bigint, last_cleanup_ts timestamp, enabled boolean"

SCHEMAS = {
    "event_file_lines": "file_path string, line_no bigint, line string",
    "topic_messages": MESSAGE_SCHEMA,
    "bronze_events": BRONZE_SCHEMA,
    **{kind.table: kind.schema for kind in KINDS},
    RETENTION_TABLE: RETENTION_SCHEMA,
}


class Dataset(Tables):
    """A mapping of table names to DataFrames, each read from the file or folder ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        apply_required_settings(spark)

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
