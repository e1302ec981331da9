"""DuckDB reference SQL for testing the gold queries."""

from viewlake.events import BROWSE, ENGAGEMENT, NOTIFICATION, SEARCH, TILE
from viewlake.functions.sql import (
    FUNNEL_COUNTS,
    attributed_engagements,
    count_where,
    tile_browse_pairs,
    upserted_rows,
    latest_rows,
)
from viewlake.plans.ingest.sql import EVENT_LINES
from viewlake.plans.kpis import sql as kpis

_HOUR_KEY = "md5(strftime(occurred_at, '%Y-%m-%d %H:00:00 +00:00')) as time_sk"

STAR_EVENTS = """(from stream_session union all by name from engagement_event union all by name from search_event
    union all by name from tile_impression union all by name from commerce_event
    union all by name from notification_event)"""

DIM_USER = "select md5(user_id) as user_sk, user_id, min(country) as country from stream_session group by all"

DIM_CONTENT = """
select distinct md5(content_id) as content_sk, content_id
from (from stream_session union all by name from tile_impression
    union all by name select clicked_content_id as content_id from search_event where content_id is not null)"""

DIM_DEVICE = """
select distinct md5(device_model) as device_sk, device_model from stream_session where device_sk is not null"""

DIM_LOCATION = """
select md5(location_id) as location_sk, location_id, min(country) as country
from stream_session where location_sk is not null group by all"""

DIM_TIME = f"""
select distinct {_HOUR_KEY}, date_trunc('hour', occurred_at) as occurred_hour, occurred_at::date as occurred_date,
    year(occurred_at)::int as year, month(occurred_at)::int as month, day(occurred_at)::int as day,
    isodow(occurred_at)::int as dow_iso, strftime(occurred_at, '%a') as dow_short, hour(occurred_at)::int as hour
from {STAR_EVENTS}"""


def _slim_fact_sql(events: str, columns: str) -> str:
    return f"""select md5(user_id) as user_sk, {_HOUR_KEY}, event_id, session_id, occurred_at, {columns},
        (select min(s.country) from stream_session s where s.user_id = fact.user_id) as country,
        date_trunc('hour', occurred_at) as hour_bucket
    from (from {events}) fact"""


FACT_SESSION = _slim_fact_sql(
    "stream_session",
    """md5(content_id) as content_sk, md5(device_model) as device_sk, md5(location_id) as location_sk, duration_sec,
    playhead_sec, avg_bitrate_kbps, rebuffer_count, rebuffer_sec, join_time_ms, device_model, location_id""",
)
FACT_ENGAGEMENT = _slim_fact_sql(
    attributed_engagements(),
    "md5(content_id) as content_sk, action, funnel_stage, playhead_sec, play_source",
)
FACT_TILE_IMPRESSION = _slim_fact_sql(
    "tile_impression",
    """md5(content_id) as content_sk, row_id, position, dwell_ms, preview_watch_ms, clicked, conversion_flag,
    conversion_latency_sec""",
)
FACT_SEARCH = _slim_fact_sql(
    "search_event", "query, results_returned, clicked_content_id"
)
FACT_NOTIFICATION = _slim_fact_sql(
    "notification_event",
    "channel, template_id, campaign_id, sent_ts, opened_ts, cta_clicked, content_targeted_id",
)
FACT_COMMERCE = _slim_fact_sql(
    "commerce_event",
    "flow_step, amount_cents, currency, plan_type, payment_method, promo_code, renewal_flag, failure_reason",
)

_NULL_BIGINT = "null::bigint"
_ORPHAN_USERS = count_where(
    f"user_sk is not null and (user_sk in (select user_sk from ({DIM_USER}))) is not true"
)
_ORPHAN_TITLES = count_where(
    f"content_sk is not null and (content_sk in (select content_sk from ({DIM_CONTENT}))) is not true"
)

GOLD_STAR_BUILD = " union all ".join(
    f"""select '{name}' as table_name, count(*) as row_count, {orphan_users} as orphan_users, {orphan_contents} as orphan_contents
    from ({query})"""
    for name, query, orphan_users, orphan_contents in [
        ("dim_user", DIM_USER, _NULL_BIGINT, _NULL_BIGINT),
        ("dim_content", DIM_CONTENT, _NULL_BIGINT, _NULL_BIGINT),
        ("dim_device", DIM_DEVICE, _NULL_BIGINT, _NULL_BIGINT),
        ("dim_location", DIM_LOCATION, _NULL_BIGINT, _NULL_BIGINT),
        ("dim_time", DIM_TIME, _NULL_BIGINT, _NULL_BIGINT),
        ("fact_session", FACT_SESSION, _ORPHAN_USERS, _ORPHAN_TITLES),
        ("fact_engagement", FACT_ENGAGEMENT, _ORPHAN_USERS, _ORPHAN_TITLES),
        ("fact_tile_impression", FACT_TILE_IMPRESSION, _ORPHAN_USERS, _ORPHAN_TITLES),
        ("fact_search", FACT_SEARCH, _ORPHAN_USERS, _NULL_BIGINT),
        ("fact_notification", FACT_NOTIFICATION, _ORPHAN_USERS, _NULL_BIGINT),
        ("fact_commerce", FACT_COMMERCE, _ORPHAN_USERS, _NULL_BIGINT),
    ]
)

GOLD_KPI_PUBLISH = " union all ".join(
    f"""select '{name}' as product, count(*) as row_count,
        {f"ifnull(sum({column}), 0)::bigint" if column else _NULL_BIGINT} as control_total from ({query})"""
    for name, query, column in [
        ("discovery_funnel", kpis.DISCOVERY_FUNNEL, "impressions"),
        ("exposure_decay", kpis.EXPOSURE_DECAY, "impressions"),
        ("notification_to_play", kpis.NOTIFICATION_TO_PLAY, "notif_sent"),
        ("friction_heatmap", kpis.FRICTION_HEATMAP, "sessions"),
        ("play_source_mix", kpis.PLAY_SOURCE_MIX, "plays"),
        ("micro_intent", kpis.MICRO_INTENT, "impressions"),
        ("friction_adjusted_cvr", kpis.FRICTION_ADJUSTED_CVR, "impressions"),
        ("time_to_value", kpis.TIME_TO_VALUE, "touched_users"),
        ("slot_quality", kpis.SLOT_QUALITY, None),
        ("renewal_cohort", kpis.RENEWAL_COHORT, "cohort_size_or_obs"),
    ]
)

_FUNNEL_KEY = "day_date, surface, row_id, position"

GOLD_INCREMENTAL_REFRESH = f"""
with earlier as (select {_FUNNEL_KEY}, {FUNNEL_COUNTS} from {tile_browse_pairs()} group by all),
later as (select {_FUNNEL_KEY}, {FUNNEL_COUNTS} from {tile_browse_pairs(upserted_rows(TILE), upserted_rows(BROWSE))} group by all)
select later.*, case when earlier.impressions is null then 'inserted'
    when later is not distinct from earlier then 'kept' else 'updated' end as change
from later left join earlier
    on {" and ".join(f"later.{key} is not distinct from earlier.{key}" for key in _FUNNEL_KEY.split(", "))}"""

# Treat event file lines as bronze rows, using file path and line number as the ingestion order.
_LINES_AS_BRONZE = f"""(select data, src_topic, 0 as ingested_at, file_path as src_partition, line_no as src_offset
    from {EVENT_LINES} where is_valid)"""

FOLDERS_TO_GOLD_END_TO_END = (
    f"with lines as materialized {_LINES_AS_BRONZE} "
    + kpis.source_mix_sql(
        attributed_engagements(
            *(
                latest_rows(kind, bronze="lines")
                for kind in (ENGAGEMENT, SEARCH, NOTIFICATION, TILE)
            )
        )
    )
)
