"""Shared fragments for the DuckDB reference queries.

Each package's ``sql`` module defines its expected results in simple, unoptimised SQL, using all-pairs
joins and windows over entire groups. The SQL is used only in tests, to validate the Spark jobs. It
expects each table to be registered as a view of the same name and the time zone to be UTC.
"""

from __future__ import annotations

from viewlake.events import FLAG, JSON, KINDS, NUMBER, TIME, EventKind

IS_PLAY = "(action = 'play' or funnel_stage = 'conversion')"

KIND_NAMES = (
    "(values "
    + ", ".join(
        f"('{kind.topic}', '{kind.file_name}', '{kind.bronze_table}', '{kind.label}')"
        for kind in KINDS
    )
    + ") kinds(src_topic, file_name, bronze_table, label)"
)


def rate(numerator: str, denominator: str, digits: int = 4) -> str:
    """Build a ratio rounded half away from zero to six decimal places and then to ``digits``, using integer arithmetic."""
    millionths = f"((2000000::hugeint * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0))"
    step = 10 ** (6 - digits)
    return f"((sign({numerator}) * (({millionths} + {step // 2}) // {step}))::double / {10**digits})"


def percent(numerator: str, denominator: str) -> str:
    return f"(((20000::hugeint * {numerator} + {denominator}) // (2 * {denominator}))::double / 100)"


def count_where(condition: str) -> str:
    return f"count(*) filter (where {condition})"


def on_time(ingestion_time_column: str = "received_at") -> str:
    return f"occurred_at >= {ingestion_time_column} - interval 6 hour"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


def is_strict_json(text: str) -> str:
    """Build a JSON check that rejects trailing commas, NaN and infinities outside strings, which DuckDB accepts."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"(json_valid({text}) and not regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf'))"


def field_text(name: str, json_expr: str = "data") -> str:
    return f"json_extract_string({json_expr}, '$.{name}')"


def typed_value(name: str, data_type: str) -> str:
    text = field_text(name)
    if data_type == TIME:
        return rf"""case
            when regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                then try_cast({text} as timestamptz)
            when regexp_full_match({text}, '\d{{1,10}}') then to_timestamp(try_cast({text} as bigint)) end"""
    if data_type == NUMBER:
        return f"try_cast(round(try_cast({text} as decimal(38, 18))) as bigint)"
    if data_type == FLAG:
        return f"""case when lower({text}) in ('true', 't', 'yes', 'y', 'on', '1') then true
            when lower({text}) in ('false', 'f', 'no', 'n', 'off', '0') then false end"""
    if data_type == JSON:
        return f"nullif(json_extract(data, '$.{name}')::varchar, 'null')"
    if name == "country":
        return f"nullif(upper({text}), '')"
    return f"trim({text}, ' ')" if name.endswith("_id") or name == "variant" else text


def typed_rows(kind: EventKind, bronze: str = "bronze_events") -> str:
    """Build a subquery that parses all bronze rows of an event type into typed columns."""
    fields = ", ".join(
        f'{typed_value(name, data_type)} as "{name}"'
        for name, data_type in kind.fields.items()
    )
    return f"""(select {fields}, ingested_at as received_at, src_partition, src_offset
        from {bronze} where src_topic = '{kind.topic}')"""


def latest_rows(
    kind: EventKind, condition: str = "true", bronze: str = "bronze_events"
) -> str:
    """Build a subquery that filters the typed rows and keeps the most recently ingested row per event ID."""
    return f"""(select * exclude (src_partition, src_offset) from {typed_rows(kind, bronze)}
        where event_id is not null and {condition}
        qualify row_number() over (
            partition by event_id order by received_at desc, src_partition desc, src_offset desc) = 1)"""


def upserted_rows(kind: EventKind, condition: str = on_time()) -> str:
    """Build a subquery for a typed table after upserting `latest_rows`, with each row's ``change`` type."""
    return f"""(with batch as {latest_rows(kind, condition)}
        select *, 'kept' as change from {kind.table} where event_id not in (select event_id from batch)
        union all by name
        select *, if(event_id in (select event_id from {kind.table}), 'updated', 'inserted') as change from batch)"""


def attributed_engagements(
    engagements: str = "engagement_event",
    searches: str = "search_event",
    notifications: str = "notification_event",
    tiles: str = "tile_impression",
    visible: str = "true",
) -> str:
    """Add attribution flags and a play source to engagements ``e``, using evidence ``x`` that satisfies ``visible``."""

    def has_evidence(evidence_table: str, condition: str, lookback_seconds: int) -> str:
        return f"""exists (from {evidence_table} x where x.user_id = e.user_id and {condition} and {visible}
            and x.occurred_at between e.occurred_at - interval {lookback_seconds} second and e.occurred_at)"""

    return f"""(select e.*,
            coalesce({field_text("source", "try_cast(e.extra as json)")} = 'tile_click', false) as by_tile_click,
            {has_evidence(searches, "x.clicked_content_id = e.content_id", 60)} as by_search,
            {has_evidence(notifications, "x.cta_clicked", 6 * 3600)} as by_notification,
            {has_evidence(tiles, "x.clicked", 60)} as by_browse_row
        from {engagements} e) flagged,
        lateral (select case when by_tile_click then 'home_row' when by_search then 'search'
            when by_notification then 'notification' when by_browse_row then 'browse_row'
            else 'unknown' end as play_source)"""


def near(event_alias: str, tolerance_seconds: int) -> str:
    """Build the interval join condition between a tile ``t`` and another event with the same user and session."""
    return f"""{event_alias}.session_id = t.session_id and {event_alias}.user_id = t.user_id
        and abs(epoch_us({event_alias}.occurred_at) - epoch_us(t.occurred_at)) <= {tolerance_seconds * 1_000_000}"""


def tile_browse_pairs(
    tiles: str = "tile_impression", browses: str = "browse_event"
) -> str:
    return f"""(select t.*, t.occurred_at::date as day_date, b.event_id as browse_event_id, b.surface as raw_surface,
            coalesce(b.surface, 'unknown') as surface, b.surface is null as surface_missing
        from {tiles} t left join {browses} b on {near("b", 120)})"""


CLICKS = count_where("clicked")
CONVERSIONS = count_where("conversion_flag")
FUNNEL_COUNTS = (
    f"count(*) as impressions, {CLICKS} as clicks, {CONVERSIONS} as conversions"
)
CLICK_RATE = rate(CLICKS, "count(*)")
CONVERSION_RATE = rate(CONVERSIONS, CLICKS)
