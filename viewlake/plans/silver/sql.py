"""DuckDB reference SQL for the silver queries, used to compute expected results in tests."""

from viewlake.events import (
    BROWSE,
    COMMERCE,
    ENGAGEMENT,
    JSON,
    KINDS,
    NOTIFICATION,
    SEARCH,
    SESSION,
    TEXT,
    TILE,
    TIME,
    EventKind,
)
from viewlake.functions.sql import (
    KIND_NAMES,
    attributed_engagements,
    count_where,
    on_time,
    percent,
    typed_rows,
    typed_value,
    upserted_rows,
    latest_rows,
)
from viewlake.plans.ingest.sql import LANDABLE_MESSAGES, REJECTED_MESSAGES

_TIME_PARTS = ", ".join(
    f"{prefix}_at::date as {prefix}_date, strftime({prefix}_at, '%H:%M:%S') as {prefix}_time, hour({prefix}_at)::int as {prefix}_hour"
    for prefix in ("occurred", "received")
)
_DATE_AND_HOUR_COLUMNS = (
    "occurred_at::date as occurred_date, hour(occurred_at)::int as occurred_hour"
)
_ATTRIBUTION_KINDS = (ENGAGEMENT, SEARCH, NOTIFICATION, TILE)

SILVER_BACKFILL_STREAM_SESSION = f"select *, {_TIME_PARTS} from {latest_rows(SESSION)}"
SILVER_BACKFILL_SEARCH_EVENT = f"select *, {_TIME_PARTS} from {latest_rows(SEARCH)}"
SILVER_BACKFILL_BROWSE_EVENT = f"select *, {_TIME_PARTS} from {latest_rows(BROWSE)}"
SILVER_BACKFILL_TILE_IMPRESSION = f"select *, {_TIME_PARTS} from {latest_rows(TILE)}"
SILVER_BACKFILL_COMMERCE_EVENT = f"select *, {_TIME_PARTS} from {latest_rows(COMMERCE)}"
SILVER_BACKFILL_NOTIFICATION_EVENT = (
    f"select *, {_TIME_PARTS} from {latest_rows(NOTIFICATION)}"
)
SILVER_BACKFILL_ENGAGEMENT_EVENT = f"""
select * exclude (by_tile_click, by_search, by_notification, by_browse_row), {_TIME_PARTS}
from {attributed_engagements(*map(latest_rows, _ATTRIBUTION_KINDS))}"""

SILVER_BACKFILL_ALL = " union all ".join(
    f"""select '{kind.label}' as table_name, *, {365 if kind is COMMERCE else 90}::bigint as retention_days
    from (select count(*) as bronze_rows, {count_where("event_id is null")} as quarantined_rows,
            count(event_id) - count(distinct event_id) as superseded_rows from {typed_rows(kind)})
    positional join (select count(*) as silver_rows, {count_where("occurred_at is null")} as undated_rows,
            min(occurred_at) as first_occurred_at, max(occurred_at) as last_occurred_at from {latest_rows(kind)})"""
    for kind in KINDS
)

SILVER_UPSERT_TILE_IMPRESSION = (
    f"select *, occurred_at::date as occurred_date from {upserted_rows(TILE, 'true')}"
)

SILVER_INCREMENTAL_MERGE = " union all ".join(
    f"""select '{kind.label}' as table_name, event_id, occurred_at, received_at, user_id, session_id, change
    from {upserted_rows(kind)}"""
    for kind in KINDS
)

_PLAY_SOURCE_COMPARISON = f"""(select merged.*, given.play_source as given_source
    from (from {attributed_engagements(*map(upserted_rows, _ATTRIBUTION_KINDS))}) merged
    left join (from {attributed_engagements()}) given using (event_id))"""

SILVER_MERGE_ENGAGEMENT = f"""
select event_id, occurred_at, user_id, content_id, action, playhead_sec, change,
    if(change = 'inserted' or change = 'updated' and given_source = 'unknown', play_source, given_source) as play_source
from {_PLAY_SOURCE_COMPARISON}"""

PLAY_ATTRIBUTION = f"""
select event_id, by_tile_click, by_search, by_notification, by_browse_row, play_source from {attributed_engagements()}"""

_LOADED_IN_SAME_OR_EARLIER_RUN = (
    "epoch_us(x.received_at) // 300000000 <= epoch_us(e.received_at) // 300000000"
)

ATTRIBUTION_REFRESH = f"""
select event_id, first_source, final_source as play_source, first_source != final_source as upgraded
from (
    select event_id, early.play_source as first_source,
        if(early.play_source = 'unknown', complete.play_source, early.play_source) as final_source
    from (from {attributed_engagements(visible=_LOADED_IN_SAME_OR_EARLIER_RUN)}) early
    join (from {attributed_engagements()}) complete using (event_id))"""

LATE_ROWS_DROPPED = f"""
select distinct src_topic, src_partition, src_offset, ingested_at,
    {typed_value("event_id", TEXT)} as event_id, {typed_value("occurred_at", TIME)} as occurred_at,
    case when event_id is null then 'no_event_id' when occurred_at is null then 'no_time'
        when not {on_time("ingested_at")} then 'late' end as reason,
    floor((epoch_us(ingested_at) - epoch_us(occurred_at)) / 1e6)::bigint as lag_seconds
from bronze_events join {KIND_NAMES} using (src_topic) where reason is not null"""


def _retention_cutoff_sql(label: str, run_date: str) -> str:
    return f"""(select date '{run_date}' - retention_days::int
        from retention_config where table_name = '{label}' and enabled)"""


RETENTION_CLEANUP = " union all ".join(
    f"""select table_name, cutoff_date, rows_deleted, rows_kept, oldest_kept_date,
        if(cutoff_date is null, last_cleanup_ts, timestamptz '2025-06-19 02:00:00+00') as last_cleanup_ts
    from retention_config join (
        select '{kind.label}' as table_name, {_retention_cutoff_sql(kind.label, "2025-06-19")} as cutoff_date,
            {count_where("expired")} as rows_deleted, {count_where("expired is not true")} as rows_kept,
            min(occurred_at::date) filter (where expired is not true) as oldest_kept_date
        from (select *, occurred_at::date < {_retention_cutoff_sql(kind.label, "2025-06-19")} as expired from {kind.table})
    ) using (table_name)""" for kind in KINDS
)

RETENTION_STORAGE_RELEASE = " union all ".join(
    f"""select '{kind.label}' as table_name, *, if(released, 0, rows_before) as rows_on_storage
    from (select occurred_date, count(*) as rows_before, released
        from (select occurred_at::date as occurred_date,
            (occurred_at::date < {_retention_cutoff_sql(kind.label, "2025-06-19")}) is true as released from {kind.table})
        group by all)"""
    for kind in KINDS
)

_HAS_EVENT_TIME = "occurred_at is not null"


def _recovered_rows_sql(kind: EventKind) -> str:
    def field_matches_sql(name: str) -> str:
        null_safe_equal = f"late.{name} is not distinct from merged.{name}"
        json_equivalent = f"json_contains(late.{name}, merged.{name}) and json_contains(merged.{name}, late.{name})"
        return (
            f"({null_safe_equal} or {json_equivalent})"
            if kind.fields[name] == JSON
            else null_safe_equal
        )

    recovered_sql = upserted_rows(kind, _HAS_EVENT_TIME)
    if kind is ENGAGEMENT:
        recovered_sql = f"(from {attributed_engagements(*(upserted_rows(input_kind, _HAS_EVENT_TIME) for input_kind in _ATTRIBUTION_KINDS))})"
    return f"""select '{kind.topic}' as src_topic, src_partition, src_offset, late.received_at as ingested_at, event_id,
        case when place > 1 then 'superseded' when merged.event_id is null then 'inserted'
            when {" and ".join(map(field_matches_sql, kind.fields))} then 'same_values' else 'updated' end as outcome,
        recovered.occurred_at, recovered.received_at,
        {"if(place > 1, null, play_source)" if kind is ENGAGEMENT else "null::varchar"} as play_source
    from (select *, rank() over (
            partition by event_id order by received_at desc, src_partition desc, src_offset desc) as place
        from (select distinct * from {typed_rows(kind)} where event_id is not null and {_HAS_EVENT_TIME})) late
    left join {upserted_rows(kind)} merged using (event_id) join {recovered_sql} recovered using (event_id)
    where late.occurred_at < late.received_at - interval 6 hour"""


SILVER_LATE_ROW_RECOVERY = " union all ".join(map(_recovered_rows_sql, KINDS))

_INPUT_EVENTS = " union all ".join(
    f"select '{kind.topic}' as src_topic, event_id, occurred_at, received_at from {kind.table}"
    for kind in KINDS
)
_OFFSET_COLUMNS = "src_topic, src_partition, src_offset"

TOPICS_TO_SILVER_STREAM = f"""
with bronze as (
    select {_OFFSET_COLUMNS}, data, ingested_at, false as appended from bronze_events
    union all select {_OFFSET_COLUMNS}, data, published_at, true
    from (select {_OFFSET_COLUMNS}, data from ({LANDABLE_MESSAGES})) join topic_messages using ({_OFFSET_COLUMNS})
    anti join bronze_events using ({_OFFSET_COLUMNS})),
judged as (
    select bronze.*, {typed_value("event_id", TEXT)} as event_id, {typed_value("occurred_at", TIME)} as occurred_at,
        case when event_id is null then 'no_event_id' when occurred_at is null then 'no_time'
            when not {on_time("ingested_at")} then 'late' end as reason
    from bronze join {KIND_NAMES} using (src_topic)),
won as (from judged where reason is null qualify row_number() over (
    partition by src_topic, event_id order by ingested_at desc, src_partition desc, src_offset desc) = 1),
stored as (select src_topic, event_id, occurred_at, ingested_at as received_at from won
    union all from ({_INPUT_EVENTS}) anti join won using (src_topic, event_id)),
landed as (
    select {_OFFSET_COLUMNS}, bool_or(appended) as appended, bool_or(reason is null) as accepted,
        arg_max_null(reason, ingested_at) as refusal, arg_max_null(event_id, ingested_at) as event_id
    from judged group by all)
select {_OFFSET_COLUMNS}, appended is true as appended,
    case when is_current then 'current' when accepted then 'superseded' else ifnull(refusal, reason) end as fate,
    event_id, occurred_at, received_at
from topic_messages left join landed using ({_OFFSET_COLUMNS})
left join (select distinct {_OFFSET_COLUMNS}, true as is_current from won) using ({_OFFSET_COLUMNS})
left join ({REJECTED_MESSAGES}) using ({_OFFSET_COLUMNS}) left join stored using (src_topic, event_id)"""

_IS_UNATTRIBUTED = "expired is not true and play_source = 'unknown' and coalesce(given_source, 'unknown') = 'unknown'"

SILVER_MAINTENANCE_CYCLE = " union all ".join(
    f"""select '{kind.label}' as table_name,
        (select {count_where(f"(event_id is not null and {on_time()}) is not true")} from {typed_rows(kind)})
            as dropped_rows,
        {count_where("change = 'updated'")} as updated_rows, {count_where("change = 'inserted'")} as inserted_rows,
        {count_where("expired")} as deleted_rows, {count_where("expired is not true")} as final_rows,
        {count_where(_IS_UNATTRIBUTED) if kind is ENGAGEMENT else "null::bigint"} as unknown_sources
    from (select *, occurred_at::date < {_retention_cutoff_sql(kind.label, "2025-06-22")} as expired
        from {_PLAY_SOURCE_COMPARISON if kind is ENGAGEMENT else upserted_rows(kind)})"""
    for kind in KINDS
)

SESSION_FRICTION_INPUTS = f"""
select user_id, content_id, occurred_at, {_DATE_AND_HOUR_COLUMNS}, join_time_ms, rebuffer_sec, rebuffer_count
from stream_session where join_time_ms is not null"""

NUMBERED_EXPOSURES = """(select *,
    row_number() over (partition by user_id, content_id order by occurred_at nulls last, event_id) as exposure_seq
    from tile_impression)"""

EXPOSURE_SEQUENCE = f"select user_id, content_id, occurred_at, {_DATE_AND_HOUR_COLUMNS}, exposure_seq from {NUMBERED_EXPOSURES}"

HOURLY_ENGAGEMENT = f"""
select {_DATE_AND_HOUR_COLUMNS}, action, play_source, count(*) as event_count,
    count(distinct user_id) as unique_users, count(distinct session_id) as unique_sessions
from {attributed_engagements()} group by all"""

_LATE_EVENT_COUNT = count_where(
    "date_diff('minute', occurred_at::timestamp, received_at::timestamp) > 30"
)

LATE_ARRIVALS = f"""
select occurred_at::date as occurred_date, event_type, count(*) as total_events, {_LATE_EVENT_COUNT} as late_arrivals,
    {percent(_LATE_EVENT_COUNT, "count(*)")} as late_arrival_pct
from (select *, 'ENGAGEMENT' as event_type from engagement_event
    union all by name select *, 'SEARCH' as event_type from search_event)
where occurred_date >= '2025-06-12' group by all"""

RETENTION_STATUS = "select *, date '2025-06-19' - last_cleanup_ts::date as days_since_cleanup from retention_config"
