"""Audit reports for the message log and the bronze tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.events import FLAG, KINDS, NUMBER, TEXT, TIME, TOPICS
from viewlake.functions.measures import total
from viewlake.functions.typed_values import (
    is_missing,
    extract_raw_fields,
    typed_value,
    with_typed_fields,
)
from viewlake.operators.frames import labels, union_by_name
from viewlake.operators.joins import lookup_join
from viewlake.operators.latest import get_latest_records
from viewlake.session import apply_required_settings
from viewlake.sources.broker import OFFSET_COLUMNS
from viewlake.sources.bronze import bronze_table

_TOPIC_PARTITION_KEY = ["src_topic", "src_partition"]


def reconcile_topics(messages: DataFrame, bronze_rows: DataFrame) -> DataFrame:
    """Count the loaded, skipped and pending messages in each topic partition."""
    loaded_offsets = bronze_rows.select(
        *OFFSET_COLUMNS, F.lit(True).alias("is_loaded")
    ).distinct()
    max_loaded_offsets = bronze_rows.groupBy(*_TOPIC_PARTITION_KEY).agg(
        F.max("src_offset").alias("loaded_up_to")
    )
    offset_status = lookup_join(
        messages.select(*OFFSET_COLUMNS).join(
            loaded_offsets, list(OFFSET_COLUMNS), "left"
        ),
        max_loaded_offsets,
        _TOPIC_PARTITION_KEY,
    )
    counts = offset_status.groupBy(*_TOPIC_PARTITION_KEY).agg(
        F.count("*").alias("messages"),
        F.min("src_offset").alias("first_offset"),
        (F.max("src_offset") + 1).alias("end_offset"),
        F.count("is_loaded").alias("loaded"),
        F.expr("count_if(is_loaded is null and src_offset < loaded_up_to)").alias(
            "skipped"
        ),
    )
    return counts.withColumn("pending", F.expr("messages - loaded - skipped"))


def summarize_table_sizes(bronze_rows: DataFrame) -> DataFrame:
    """Return the row count, distinct offset count and ingestion time range per bronze table, including empty ones."""
    offset_stats = (
        bronze_rows.filter(F.col("src_topic").isin(TOPICS))
        .groupBy(bronze_table().alias("table_name"), "src_partition", "src_offset")
        .agg(F.count("*").alias("copies"), *_ingestion_time_bounds())
    )
    table_names = labels(
        bronze_rows.sparkSession, "table_name", [kind.bronze_table for kind in KINDS]
    )
    return (
        union_by_name([offset_stats, table_names])
        .groupBy("table_name")
        .agg(
            total("copies").alias("row_count"),
            F.count("copies").alias("distinct_positions"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        )
    )


def get_latest_rows(bronze_rows: DataFrame) -> DataFrame:
    """Return the most recently ingested row of each table, to spot-check current producer payloads."""
    rows = bronze_rows.filter(F.col("src_topic").isin(TOPICS)).select(
        bronze_table().alias("table_name"), "*"
    )
    return get_latest_records(
        rows, ["table_name"], ["ingested_at", "src_partition", "src_offset"]
    )


def find_duplicate_events(bronze_rows: DataFrame) -> DataFrame:
    """Return the events that were ingested more than once.

    Duplicates at a single offset indicate a loader replay, multiple offsets indicate a producer
    resend, and multiple payload versions indicate a correction. Payloads are compared by SHA-256
    hash to avoid shuffling the JSON itself.
    """
    events = with_typed_fields(bronze_rows, {"event_id": TEXT}).filter(
        F.col("event_id").isNotNull()
    )
    return (
        events.groupBy("src_topic", "event_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("src_partition", "src_offset").alias("positions"),
            F.count_distinct(F.unhex(F.sha2("data", 256))).alias("versions"),
            *_ingestion_time_bounds(),
        )
        .filter(F.col("copies") > 1)
    )


def profile_field_quality(bronze_rows: DataFrame) -> DataFrame:
    """Count the missing, unparseable and valid values of each topic's timestamp, numeric and boolean fields."""
    fields = {
        name: type_
        for kind in KINDS
        for name, type_ in kind.fields.items()
        if type_ in (TIME, NUMBER, FLAG)
    }
    field_counts = [
        F.struct(
            F.lit(name).alias("field"),
            F.count_if(is_missing(name)).alias("missing"),
            F.count(typed_value(name, type_)).alias("readable"),
        )
        for name, type_ in fields.items()
    ]
    # Aggregate all fields for all topics in one pass, then filter each topic to the fields in its schema.
    topic_fields = [
        f"{kind.topic}/{name}"
        for kind in KINDS
        for name in kind.fields
        if name in fields
    ]
    return (
        extract_raw_fields(bronze_rows.filter(F.col("src_topic").isin(TOPICS)), fields)
        .groupBy("src_topic")
        .agg(F.count("*").alias("total_rows"), F.array(*field_counts).alias("tallies"))
        .select("src_topic", "total_rows", F.inline("tallies"))
        .filter(F.concat_ws("/", "src_topic", "field").isin(topic_fields))
        .withColumn("unreadable", F.expr("total_rows - missing - readable"))
        .select("src_topic", "field", "total_rows", "missing", "unreadable", "readable")
    )


def profile_field_types(bronze_rows: DataFrame) -> DataFrame:
    """Return the top-level fields and JSON types observed in each topic, with first and last seen times."""
    apply_required_settings(bronze_rows.sparkSession)
    json_fields = F.try_variant_get(
        F.try_parse_json("data"), "$", "map<string, variant>"
    )
    json_type = F.expr("""case substring_index(coalesce(spark_type, 'VOID'), '<', 1)
            when 'STRING' then 'string' when 'BOOLEAN' then 'boolean' when 'VOID' then 'null'
            when 'OBJECT' then 'object' when 'ARRAY' then 'array' else 'number'
        end""")
    return (
        bronze_rows.select(
            "src_topic", "ingested_at", F.explode(json_fields).alias("field", "value")
        )
        .withColumn("spark_type", F.schema_of_variant("value"))
        .groupBy("src_topic", "field", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("row_count"),
            *_ingestion_time_bounds("first_seen", "last_seen"),
        )
    )


def _ingestion_time_bounds(
    min_alias: str = "first_ingested_at", max_alias: str = "last_ingested_at"
) -> tuple[Column, Column]:
    return F.min("ingested_at").alias(min_alias), F.max("ingested_at").alias(max_alias)
