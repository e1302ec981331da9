"""DuckDB reference SQL for the ingest queries, used to compute expected results in tests."""

from viewlake.events import FLAG, KINDS, NUMBER, TEXT, TIME
from viewlake.functions.sql import (
    KIND_NAMES,
    count_where,
    field_text,
    is_strict_json,
    strip_whitespace,
    typed_value,
)

EVENT_LINES = f"""(select file_path, line_no, src_topic, {strip_whitespace("line")} as data,
        {is_strict_json("data")} as is_valid
    from event_file_lines join {KIND_NAMES} on string_split(file_path, '/')[-1] = file_name)"""

_MESSAGES = f"""(select *, {strip_whitespace("decode(msg_value, 'ignore')")} as data,
        case when bronze_table is null then 'unknown_topic' when coalesce(data, '') = '' then 'blank'
            when not {is_strict_json("data")} then 'malformed' end as reason
    from topic_messages left join {KIND_NAMES} using (src_topic))"""

PUBLISH_EVENT_FOLDERS = f"""
select src_topic, row_number() over (partition by src_topic order by file_path, line_no) - 1 as send_order,
    file_path, {field_text("session_id")} as msg_key, data as msg_value
from {EVENT_LINES} where is_valid"""

LANDABLE_MESSAGES = f"""
select src_topic, src_partition, src_offset, bronze_table, data from {_MESSAGES} where reason is null"""

BRONZE_LAND_FOLDERS_STREAM = f"""
select file_path, src_topic, count(*) as total_lines, {count_where("data = ''")} as blank_lines,
    {count_where("is_valid")} as landed_lines, {count_where("data != '' and not is_valid")} as malformed_lines
from {EVENT_LINES} group by all"""

BRONZE_RESUME_LOAD = f"""
select src_topic, src_partition, src_offset, false as appended, count(*) as copies, arg_max(data, ingested_at) as data
from bronze_events group by src_topic, src_partition, src_offset
union all
select src_topic, src_partition, src_offset, true, 1, data
from ({LANDABLE_MESSAGES}) anti join bronze_events using (src_topic, src_partition, src_offset)"""

REJECTED_MESSAGES = f"""
select src_topic, src_partition, src_offset, reason, octet_length(msg_value) as value_bytes
from {_MESSAGES} where reason is not null"""

TOPIC_MESSAGE_COUNTS = f"""
with judged as (
    select *,
        exists (from bronze_events b where b.src_topic = m.src_topic and b.src_partition = m.src_partition
            and b.src_offset = m.src_offset) as is_loaded,
        exists (from bronze_events b where b.src_topic = m.src_topic and b.src_partition = m.src_partition
            and b.src_offset > m.src_offset) as is_passed
    from topic_messages m)
select src_topic, src_partition, count(*) as messages, min(src_offset) as first_offset,
    max(src_offset) + 1 as end_offset, {count_where("is_loaded")} as loaded,
    {count_where("is_passed and not is_loaded")} as skipped, {count_where("not (is_passed or is_loaded)")} as pending
from judged group by all"""

BRONZE_ROW_COUNTS = f"""
select bronze_table as table_name, count(data) as row_count,
    count(distinct src_partition || ':' || src_offset) as distinct_positions,
    min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at
from {KIND_NAMES} left join bronze_events using (src_topic) group by all"""

BRONZE_NEWEST_ROWS = f"""
select bronze_table as table_name, data, ingested_at, src_topic, src_partition, src_offset
from bronze_events join {KIND_NAMES} using (src_topic)
qualify row_number() over (partition by src_topic order by ingested_at desc, src_partition desc, src_offset desc) = 1"""

BRONZE_DUPLICATE_EVENTS = f"""
select src_topic, {typed_value("event_id", TEXT)} as event_id, count(*) as copies,
    count(distinct (src_partition, src_offset)) as positions, count(distinct data) as versions,
    min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at
from bronze_events where event_id is not null group by all having copies > 1"""

BRONZE_FIELD_QUALITY = " union all ".join(
    f"""select src_topic, '{name}' as field, count(*) as total_rows, {count_where("raw is null")} as missing,
        {count_where("raw is not null and typed is null")} as unreadable, count(typed) as readable
    from (select src_topic, {field_text(name)} as raw, {typed_value(name, type_)} as typed from bronze_events)
    where src_topic = '{kind.topic}' group by src_topic"""
    for kind in KINDS
    for name, type_ in kind.fields.items()
    if type_ in (TIME, NUMBER, FLAG)
)

BRONZE_SCHEMA_DRIFT = """
select src_topic, member.key as field,
    case when member.type = 'VARCHAR' then 'string'
        when member.type in ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') then lower(member.type)
        else 'number' end as json_type,
    count(*) as row_count, min(ingested_at) as first_seen, max(ingested_at) as last_seen
from (from bronze_events where json_type(data) = 'OBJECT'), json_each(data) member group by all"""
