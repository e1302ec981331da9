"""DuckDB reference queries for the tests, giving each streaming job's expected output after all input is processed."""

from viewlake.events import BROWSE, ENGAGEMENT, NOTIFICATION, SEARCH, TILE, EventKind
from viewlake.functions.sql import (
    CLICKS,
    FUNNEL_COUNTS,
    attributed_engagements,
    on_time,
    tile_browse_pairs,
    latest_rows,
)


def _on_time_rows_sql(kind: EventKind) -> str:
    return f"(from {kind.table} where {on_time()})"


STREAM_HOURLY_ENGAGEMENT = f"""
select date_trunc('hour', occurred_at) as hour_start, action, count(*) as event_count,
    count(distinct user_id) as unique_users, count(distinct session_id) as unique_sessions
from {_on_time_rows_sql(ENGAGEMENT)} group by all"""

STREAM_TILE_SURFACE = f"""
select event_id as tile_event_id, browse_event_id, occurred_at, row_id, position, clicked, raw_surface as surface
from {tile_browse_pairs(_on_time_rows_sql(TILE), _on_time_rows_sql(BROWSE))}"""

STREAM_PLAY_ATTRIBUTION = f"""
select event_id, user_id, occurred_at, play_source
from {attributed_engagements(*map(_on_time_rows_sql, (ENGAGEMENT, SEARCH, NOTIFICATION, TILE)))}"""

STREAM_EXPOSURE_STATE = f"""
select user_id, content_id, md5(user_id || '|' || content_id) as pair_sk, count(*) as exposures, {CLICKS} as clicks,
    min(occurred_at) as first_seen_at, max(occurred_at) as last_seen_at,
    max(occurred_at) filter (where clicked) as last_click_at
from {_on_time_rows_sql(TILE)} where pair_sk is not null group by all"""

STREAM_CORRECTED_SLOT_COUNTS = f"""
select date_trunc('hour', occurred_at) as hr, row_id, position, {FUNNEL_COUNTS}
from {latest_rows(TILE, on_time())} group by all"""
