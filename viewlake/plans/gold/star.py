"""The star schema: five dimensions, six facts and a slim view of each fact."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import (
    COMMERCE,
    ENGAGEMENT,
    NOTIFICATION,
    SEARCH,
    SESSION,
    TILE,
    EventKind,
)
from viewlake.functions.keys import hour_key, text_key
from viewlake.functions.measures import total
from viewlake.functions.times import hour_start, utc_date, utc_hour
from viewlake.operators.frames import labels, union_by_name
from viewlake.operators.joins import lookup_join
from viewlake.plans.silver.attribution import attributed_engagement
from viewlake.plans.silver.tables import open_silver
from viewlake.session import run_concurrently
from viewlake.sources.dataset import Tables
from viewlake.sources.store import Store

# Maps each surrogate key to the natural key column it is derived from.
NATURAL_KEYS = {
    "user_sk": "user_id",
    "content_sk": "content_id",
    "device_sk": "device_model",
    "location_sk": "location_id",
}

# Partition column of the fact tables; filtering on it enables partition pruning.
FACT_DATE = "occurred_date"

_WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


@dataclass(frozen=True)
class FactSpec:
    """Definition of a fact table with one row per event: surrogate keys, IDs, event time and kind-specific columns."""

    kind: EventKind
    keys: tuple[str, ...]
    columns: tuple[str, ...]

    def build(self, silver: Tables) -> DataFrame:
        events_df = (
            attributed_engagement(silver)
            if self.kind is ENGAGEMENT
            else silver[self.kind.table]
        )
        surrogate_keys = [text_key(NATURAL_KEYS[key]).alias(key) for key in self.keys]
        time_key = hour_key("occurred_at").alias("time_sk")
        event_date = utc_date("occurred_at").alias(FACT_DATE)
        return events_df.select(
            *surrogate_keys,
            time_key,
            "event_id",
            "session_id",
            "occurred_at",
            *self.columns,
            event_date,
        )

    @property
    def view_joins(self) -> dict[str, tuple[str, str]]:
        """Map each dimension in the slim view to its join key and the column it adds."""
        joins = {
            "dim_user": ("user_sk", "country"),
            "dim_device": ("device_sk", "device_model"),
            "dim_location": ("location_sk", "location_id"),
            "dim_time": ("time_sk", "occurred_hour as hour_bucket"),
        }
        return {
            name: join_spec
            for name, join_spec in joins.items()
            if join_spec[0] in (*self.keys, "time_sk")
        }


FACTS = {
    "fact_session": FactSpec(
        SESSION,
        ("user_sk", "content_sk", "device_sk", "location_sk"),
        (
            "duration_sec",
            "playhead_sec",
            "avg_bitrate_kbps",
            "rebuffer_count",
            "rebuffer_sec",
            "join_time_ms",
        ),
    ),
    "fact_engagement": FactSpec(
        ENGAGEMENT,
        ("user_sk", "content_sk"),
        ("action", "funnel_stage", "playhead_sec", "play_source"),
    ),
    "fact_tile_impression": FactSpec(
        TILE,
        ("user_sk", "content_sk"),
        (
            "row_id",
            "position",
            "dwell_ms",
            "preview_watch_ms",
            "clicked",
            "conversion_flag",
            "conversion_latency_sec",
        ),
    ),
    "fact_search": FactSpec(
        SEARCH, ("user_sk",), ("query", "results_returned", "clicked_content_id")
    ),
    "fact_notification": FactSpec(
        NOTIFICATION,
        ("user_sk",),
        (
            "channel",
            "template_id",
            "campaign_id",
            "sent_ts",
            "opened_ts",
            "cta_clicked",
            "content_targeted_id",
        ),
    ),
    "fact_commerce": FactSpec(COMMERCE, ("user_sk",), tuple(COMMERCE.payload)),
}


def dim_user(silver: Tables) -> DataFrame:
    """Build the user dimension from playback sessions, including the null user, using the minimum country per user."""
    return _with_surrogate_key(
        silver[SESSION.table].groupBy("user_id").agg(F.min("country").alias("country")),
        "user_sk",
    )


def dim_content(silver: Tables) -> DataFrame:
    """Build the content dimension from playback sessions, tile impressions and search clicks."""
    search_clicks_df = (
        silver[SEARCH.table].selectExpr("clicked_content_id as content_id").dropna()
    )
    content_ids_df = union_by_name(
        [
            silver[SESSION.table].select("content_id"),
            silver[TILE.table].select("content_id"),
            search_clicks_df,
        ]
    )
    return _with_surrogate_key(content_ids_df.distinct(), "content_sk")


def dim_device(silver: Tables) -> DataFrame:
    """Build the device dimension from the distinct device models in playback sessions."""
    return _with_surrogate_key(
        silver[SESSION.table].select("device_model").dropna().distinct(), "device_sk"
    )


def dim_location(silver: Tables) -> DataFrame:
    """Build the location dimension from playback sessions, using the minimum country per location."""
    sessions_df = silver[SESSION.table].dropna(subset="location_id")
    return _with_surrogate_key(
        sessions_df.groupBy("location_id").agg(F.min("country").alias("country")),
        "location_sk",
    )


def dim_time(event_times_df: DataFrame) -> DataFrame:
    """Return the distinct UTC hours of ``occurred_at`` with calendar attributes; null timestamps yield an all-null row."""
    day = utc_date("occurred_hour")
    return (
        event_times_df.select(hour_start("occurred_at").alias("occurred_hour"))
        .distinct()
        .select(
            hour_key("occurred_hour").alias("time_sk"),
            "occurred_hour",
            day.alias("occurred_date"),
            F.year(day).alias("year"),
            F.month(day).alias("month"),
            F.day(day).alias("day"),
            (F.weekday(day) + 1).alias("dow_iso"),
            F.get(F.lit(_WEEKDAYS), F.weekday(day)).alias("dow_short"),
            utc_hour("occurred_hour").alias("hour"),
        )
    )


_ENTITY_DIMENSIONS = {
    "dim_user": dim_user,
    "dim_content": dim_content,
    "dim_device": dim_device,
    "dim_location": dim_location,
}
STAR_TABLES = (*_ENTITY_DIMENSIONS, "dim_time", *FACTS)


def build_star(
    spark: SparkSession, silver_location: str, gold_location: str
) -> DataFrame:
    """Rebuild the star schema from a single silver snapshot, register its slim views and return `build_star_report`."""
    gold = Store(spark, gold_location)
    write_star(open_silver(spark, silver_location), gold)
    snapshot = gold.snapshot()
    register_slim_views(snapshot)
    return build_star_report(snapshot)


def write_star(
    silver: Tables, gold: Store, table_names: Sequence[str] = STAR_TABLES
) -> None:
    """Overwrite the given star schema tables in one transaction; on failure, the previous versions remain."""
    with gold.transaction() as txn:
        unchanged_facts = {
            name: txn[name] for name in FACTS if name in txn and name not in table_names
        }
        builders = {
            **_ENTITY_DIMENSIONS,
            "dim_time": lambda tables: dim_time(
                _get_fact_event_times(tables, unchanged_facts, table_names)
            ),
            **{name: fact.build for name, fact in FACTS.items()},
        }

        def write_table(name: str) -> None:
            txn.overwrite(
                name, builders[name](silver), FACT_DATE if name in FACTS else None
            )

        run_concurrently(
            gold.spark,
            write_table,
            sorted(table_names, key=lambda name: name not in FACTS),
        )


def _get_fact_event_times(
    silver: Tables, unchanged_facts: Tables, rebuilt_names: Sequence[str]
) -> DataFrame:
    """Return event timestamps for the facts present in gold after a rebuild, or for all six if there are none."""
    source_dfs = [
        silver[FACTS[name].kind.table] for name in rebuilt_names if name in FACTS
    ] + list(unchanged_facts.values())
    source_dfs = source_dfs or [silver[fact.kind.table] for fact in FACTS.values()]
    return union_by_name(df.select("occurred_at") for df in source_dfs)


def build_slim_view(gold: Tables, fact_name: str) -> DataFrame:
    """Enrich a stored fact table with user country, hour bucket and, for sessions, device and location.

    No join hints are needed: the dimensions are stored tables, so Spark decides whether to broadcast
    each from its actual size and otherwise applies skew join handling.
    """
    view_df = gold[fact_name]
    for dimension_name, (join_key, column) in FACTS[fact_name].view_joins.items():
        view_df = lookup_join(
            view_df, gold[dimension_name].selectExpr(join_key, column), [join_key]
        )
    return view_df


def register_slim_views(gold: Tables) -> None:
    """Register each stored fact table's slim view as the temporary view ``sl_<fact>``."""
    for name in FACTS:
        if name in gold:
            build_slim_view(gold, name).createOrReplaceTempView(f"sl_{name}")


def build_star_report(gold: Tables) -> DataFrame:
    """Return each table's row count and, for facts, counts of rows whose user or content key has no dimension match."""
    fk_checks = {
        "orphan_users": ("user_sk", "dim_user"),
        "orphan_contents": ("content_sk", "dim_content"),
    }

    def unpivot_foreign_keys(name: str) -> DataFrame:
        stack_pairs = [
            f"'{key}', {key}"
            for key, _ in fk_checks.values()
            if key in FACTS[name].keys
        ]
        return gold[name].selectExpr(
            f"'{name}' as table_name",
            f"stack({len(stack_pairs)}, {', '.join(stack_pairs)}) as (key, value)",
        )

    # Scan each fact table once. Every row has one user key, so the user key counts also sum to the row count.
    key_counts_df = (
        union_by_name(map(unpivot_foreign_keys, FACTS))
        .groupBy("table_name", "key", "value")
        .count()
    )
    dimension_keys_df = union_by_name(
        gold[name].selectExpr(f"'{key}' key", f"{key} value", "true known")
        for key, name in fk_checks.values()
    )
    facts_df = key_counts_df.join(
        dimension_keys_df, ["key", "value"], "left"
    ).withColumn("row_count", F.expr("if(key = 'user_sk', count, 0)"))
    dimension_dfs = (
        gold[name].selectExpr(f"'{name}' table_name", "1 row_count")
        for name in STAR_TABLES - FACTS.keys()
    )

    aggregations = [total("row_count").alias("row_count")]
    for column, (key, _) in fk_checks.items():
        orphan_count = total(
            "count",
            where=F.expr(f"key = '{key}' and value is not null and known is null"),
        )
        has_key = F.col("table_name").isin(
            [name for name, fact in FACTS.items() if key in fact.keys]
        )
        aggregations.append(F.when(has_key, orphan_count).alias(column))
    table_names_df = labels(facts_df.sparkSession, "table_name", STAR_TABLES)
    return (
        union_by_name([facts_df, *dimension_dfs, table_names_df])
        .groupBy("table_name")
        .agg(*aggregations)
    )


def _with_surrogate_key(dimension_df: DataFrame, key: str) -> DataFrame:
    return dimension_df.select(text_key(NATURAL_KEYS[key]).alias(key), "*")
