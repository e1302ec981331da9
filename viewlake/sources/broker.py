"""Message brokers: Kafka and a file-based substitute."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import TOPICS
from viewlake.functions.measures import translate
from viewlake.operators.frames import create_empty_df
from viewlake.session import apply_required_settings, temporary_settings
from viewlake.sources.files import FILE_STREAM_OPTIONS, Location

OFFSET_COLUMNS = ("src_topic", "src_partition", "src_offset")
MESSAGE_SCHEMA = "src_topic string, src_partition int, src_offset bigint, msg_key binary, msg_value binary, published_at timestamp"

# Small segments allow small micro-batches; large segments suit bulk loads.
SEGMENT_ROWS = 10_000
BULK_SEGMENT_ROWS = 1_000_000


class Broker(Protocol):
    def send(self, messages: DataFrame, max_per_second: float | None = None) -> None:
        """Publish messages with the columns ``src_topic, send_order, file_path, msg_key, msg_value``."""

    def sent_files(self) -> DataFrame:
        """Return the ``file_path`` of each file known to have been published."""

    def subscribe(self, batch_rows: int | None = None) -> DataFrame:
        """Return a stream of `MESSAGE_SCHEMA` rows, starting from the earliest offset."""


class FolderBroker:
    """A message log stored as Parquet segments of at most ``segment_rows`` rows.

    Each topic has one partition and is therefore totally ordered. The partition is only logical:
    a topic's messages span many files and are written and read in parallel.
    """

    def __init__(
        self, spark: SparkSession, location: str, segment_rows: int = SEGMENT_ROWS
    ):
        self.spark = spark
        self.folder = Location(spark, location)
        self.segment_rows = segment_rows
        self.folder.make_folder()
        apply_required_settings(spark)

    def read(self) -> DataFrame:
        """Read all messages, including the ``file_path`` they were published from."""
        schema = f"{MESSAGE_SCHEMA}, file_path string"
        if not self.folder.count_children("[!_]*"):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            str(self.folder), recursiveFileLookup=True
        )

    def sent_files(self) -> DataFrame:
        return self.read().select("file_path").distinct()

    def subscribe(self, batch_rows: int | None = None) -> DataFrame:
        """Stream the log. Each micro-batch reads as many whole segments as fit in ``batch_rows``, at least one."""
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            **FILE_STREAM_OPTIONS
        )
        if batch_rows:
            reader = reader.option(
                "maxFilesPerTrigger", max(1, batch_rows // self.segment_rows)
            )
        return reader.parquet(str(self.folder))

    def send(self, messages: DataFrame, max_per_second: float | None = None) -> None:
        end_offsets = dict(
            self.read().groupBy("src_topic").agg(F.max("src_offset") + 1).collect()
        )
        base_offset = F.coalesce(translate(F.col("src_topic"), end_offsets), F.lit(0))
        # Offsets preserve ordering here, so messages with the same key can go to different Spark partitions.
        outgoing_df = (
            _partition_with_rate_limit(messages, F.col("send_order"), max_per_second)
            if max_per_second
            else messages
        )
        records = outgoing_df.select(
            "src_topic",
            F.lit(0).alias("src_partition"),
            (base_offset + F.col("send_order")).alias("src_offset"),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            F.current_timestamp().alias("published_at"),
            "file_path",
        )
        # Shrink large segments when needed so that the write uses all cores.
        rows_per_core = messages.count() // self.spark.sparkContext.defaultParallelism
        rows_per_segment = min(self.segment_rows, max(SEGMENT_ROWS, rows_per_core // 2))
        segment_id = F.expr(f"lpad(string(src_offset div {rows_per_segment}), 12, '0')")
        partition_columns = {"topic": F.col("src_topic"), "segment": segment_id}
        segments = records.withColumns(partition_columns).repartition(
            *partition_columns
        )
        self._append(
            segments.sortWithinPartitions(*partition_columns, "src_offset"),
            partition_by=list(partition_columns),
        )

    def restore(self, log_df: DataFrame) -> None:
        """Append an exported message log, preserving its partitions and offsets."""
        sort_keys = ["src_offset", "src_topic", "src_partition"]
        # Each range partition ends in a partial segment, so many small ones would underfill every micro-batch.
        with temporary_settings(
            log_df.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m"},
        ):
            self._append(
                log_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
                partition_by=[],
            )

    def _append(self, records: DataFrame, partition_by: list[str]) -> None:
        """Append records atomically. The caller must arrange them so the output files are in offset order.

        File streams process files by modification time, so those times are set in offset order.
        Otherwise an event could be ingested after its own correction and overwrite it.
        """
        with self.folder.draft() as staging_folder:
            records.write.option("maxRecordsPerFile", self.segment_rows).parquet(
                str(staging_folder), partitionBy=partition_by
            )
            mtime_ms = 0
            for segment in _iter_files_in_write_order(staging_folder):
                mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
                segment.set_modified(mtime_ms)
            staging_folder.move_to(self.folder / uuid.uuid4().hex)


class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires ``spark-sql-kafka-0-10`` on Spark's classpath.

    ``options`` are passed to Spark's Kafka connector, for example ``kafka.security.protocol``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def sent_files(self) -> DataFrame:
        """Return an empty DataFrame, as Kafka does not track source files. Resent files are deduplicated in silver."""
        return create_empty_df(self.spark, "file_path string")

    def subscribe(self, batch_rows: int | None = None) -> DataFrame:
        options = {
            "subscribe": ",".join(TOPICS),
            "startingOffsets": "earliest",
            **self.options,
        }
        if batch_rows:
            options["maxOffsetsPerTrigger"] = str(batch_rows)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, messages: DataFrame, max_per_second: float | None = None) -> None:
        options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }
        to_kafka_records(messages, max_per_second).write.format("kafka").options(
            **options
        ).save()


def to_kafka_records(
    messages: DataFrame, max_per_second: float | None = None
) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, preserving send order per key.

    Messages with the same key are sent by a single task, which keeps them ordered within a Kafka
    partition. Messages without a key are distributed evenly.
    """
    partition_key = F.coalesce("msg_key", F.col("send_order").cast("string"))
    return _partition_with_rate_limit(
        messages, partition_key, max_per_second
    ).selectExpr("src_topic topic", "msg_key key", "msg_value value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    selected_df = records.select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )
    return selected_df.toDF(*OFFSET_COLUMNS, "msg_key", "msg_value", "published_at")


def _iter_files_in_write_order(folder: Location) -> Iterator[Location]:
    """Yield the part files of one write, ordered by partition folder, task number and file counter."""
    for partition in folder.children("*=*"):
        yield from _iter_files_in_write_order(partition)

    def parse_task_and_counter(file: Location) -> tuple[int, ...]:
        return tuple(
            map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", file.name).groups())
        )

    yield from sorted(folder.children("part-*"), key=parse_task_and_counter)


def _partition_with_rate_limit(
    messages: DataFrame, partition_key: Column, max_per_second: float | None
) -> DataFrame:
    """Repartition by topic and ``partition_key`` in send order, splitting any rate limit evenly across partitions."""
    num_partitions = messages.sparkSession.sparkContext.defaultParallelism
    sorted_df = messages.repartition(
        num_partitions, "src_topic", partition_key
    ).sortWithinPartitions("src_topic", "send_order")
    if not max_per_second:
        return sorted_df
    rate_per_partition = max_per_second / num_partitions

    def throttle_batches(batches):
        start_time = time.monotonic()
        rows_sent = 0
        chunk_size = max(1, int(rate_per_partition / 10))
        for batch in batches:
            for start_row in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start_row, chunk_size)
                rows_sent += chunk.num_rows
                time.sleep(
                    max(
                        0.0,
                        start_time + rows_sent / rate_per_partition - time.monotonic(),
                    )
                )
                yield chunk

    return sorted_df.mapInArrow(throttle_batches, sorted_df.schema)
