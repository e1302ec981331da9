"""Topic names, table names, schemas and shared definitions for the seven behaviour event types."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlake.functions.times import to_micros

TEXT = "string"
TIME = "timestamp"
NUMBER = "bigint"
FLAG = "boolean"
JSON = "json"

UNKNOWN = "unknown"
ALLOWED_LATENESS = timedelta(hours=6)

# The checkout steps that start a subscription.
SIGN_UP_STEPS = ("subscribe", "purchase", "trial_start")

# User and context identifiers common to all event types.
CONTEXT_IDS = (
    "user_id",
    "household_id",
    "profile_id",
    "session_id",
    "device_id",
    "location_id",
)


@dataclass(frozen=True, eq=False)
class EventKind:
    """An event type's source file, topic, bronze table, typed table and payload schema."""

    table: str
    topic: str
    bronze_table: str
    payload: dict[str, str]

    @property
    def file_name(self) -> str:
        return f"bronze_{self.table}.ndjson"

    @property
    def label(self) -> str:
        """The table name used in policies and reports."""
        return self.table.upper()

    @property
    def fields(self) -> dict[str, str]:
        """The names and types of the JSON fields stored in the typed table."""
        return {
            "event_id": TEXT,
            "occurred_at": TIME,
            **dict.fromkeys(CONTEXT_IDS, TEXT),
            **self.payload,
        }

    @property
    def schema(self) -> str:
        """The typed table's DDL schema: the JSON fields plus the ingestion timestamp."""
        columns = {
            "event_id": TEXT,
            "occurred_at": TIME,
            "received_at": TIME,
            **self.fields,
        }
        return ", ".join(
            f"{name} {TEXT if data_type == JSON else data_type}"
            for name, data_type in columns.items()
        )


SESSION = EventKind(
    table="stream_session",
    topic="behav.stream_session",
    bronze_table="STREAM_SESSION_RAW",
    payload={
        "content_id": TEXT,
        "country": TEXT,
        "experiment_id": TEXT,
        "variant": TEXT,
        "start_ts": TIME,
        "end_ts": TIME,
        "duration_sec": NUMBER,
        "playhead_sec": NUMBER,
        "avg_bitrate_kbps": NUMBER,
        "rebuffer_count": NUMBER,
        "rebuffer_sec": NUMBER,
        "join_time_ms": NUMBER,
        "network_type": TEXT,
        "device_model": TEXT,
    },
)
ENGAGEMENT = EventKind(
    table="engagement_event",
    topic="behav.engagement",
    bronze_table="ENGAGEMENT_RAW",
    payload={
        "content_id": TEXT,
        "action": TEXT,
        "funnel_stage": TEXT,
        "playhead_sec": NUMBER,
        "extra": JSON,
    },
)
SEARCH = EventKind(
    table="search_event",
    topic="behav.search",
    bronze_table="SEARCH_RAW",
    payload={
        "query": TEXT,
        "results_returned": NUMBER,
        "clicked_content_id": TEXT,
        "latency_ms": NUMBER,
    },
)
BROWSE = EventKind(
    table="browse_event",
    topic="behav.browse",
    bronze_table="BROWSE_RAW",
    payload={
        "surface": TEXT,
        "view_type": TEXT,
        "nav_action": TEXT,
        "rail_id": TEXT,
        "position": NUMBER,
        "impression_value": NUMBER,
    },
)
TILE = EventKind(
    table="tile_impression",
    topic="behav.tile_impression",
    bronze_table="TILE_IMPR_RAW",
    payload={
        "content_id": TEXT,
        "tile_id": TEXT,
        "row_id": TEXT,
        "position": NUMBER,
        "dwell_ms": NUMBER,
        "preview_watch_ms": NUMBER,
        "clicked": FLAG,
        "conversion_flag": FLAG,
        "conversion_latency_sec": NUMBER,
    },
)
COMMERCE = EventKind(
    table="commerce_event",
    topic="behav.commerce",
    bronze_table="COMMERCE_RAW",
    payload={
        "flow_step": TEXT,
        "amount_cents": NUMBER,
        "currency": TEXT,
        "plan_type": TEXT,
        "payment_method": TEXT,
        "promo_code": TEXT,
        "renewal_flag": FLAG,
        "failure_reason": TEXT,
    },
)
NOTIFICATION = EventKind(
    table="notification_event",
    topic="behav.notification",
    bronze_table="NOTIFICATION_RAW",
    payload={
        "notif_id": TEXT,
        "channel": TEXT,
        "template_id": TEXT,
        "campaign_id": TEXT,
        "sent_ts": TIME,
        "opened_ts": TIME,
        "cta_clicked": FLAG,
        "content_targeted_id": TEXT,
    },
)

KINDS = (SESSION, ENGAGEMENT, SEARCH, BROWSE, TILE, COMMERCE, NOTIFICATION)
TOPICS = [kind.topic for kind in KINDS]


def is_play() -> Column:
    """Check whether an engagement event counts as a play, based on its action or funnel stage."""
    return (F.col("action") == "play") | (F.col("funnel_stage") == "conversion")


def is_on_time(ingestion_time_column: str = "received_at") -> Column:
    """Check whether an event was ingested within the allowed lateness; null if the event time is null."""
    return F.unix_micros(ingestion_time_column) - F.unix_micros(
        "occurred_at"
    ) <= to_micros(ALLOWED_LATENESS)


def fill_unknown(column: str) -> Column:
    """Replace nulls in a categorical column with ``unknown``."""
    return F.coalesce(column, F.lit(UNKNOWN)).alias(column)
