"""DuckDB reference queries used to test the KPI queries."""

from viewlake.functions.sql import (
    CLICK_RATE,
    CLICKS,
    CONVERSION_RATE,
    CONVERSIONS,
    FUNNEL_COUNTS,
    IS_PLAY,
    attributed_engagements,
    count_where,
    near,
    percent,
    rate,
    tile_browse_pairs,
)
from viewlake.plans.silver.sql import NUMBERED_EXPOSURES


def _weighted_min_max_sql(
    weights: dict[str, float], value_template: str = "{}", range_filter: str = "true"
) -> str:
    """Build SQL for a weighted sum of min-max scaled columns, taking bounds from rows matching ``range_filter``."""
    terms = []
    for column, weight in weights.items():
        low, high = (
            f"{bound}({column}) filter (where {range_filter}) over ()"
            for bound in ("min", "max")
        )
        terms.append(
            f"if({high} > {low}, {weight} * (({value_template.format(column)} - {low}) / ({high} - {low})), 0)"
        )
    return f"({' + '.join(terms)})::double"


def friction(value_template: str = "{}") -> str:
    weights = {"join_time_ms": 0.5, "rebuffer_sec": 1, "rebuffer_count": 0.5}
    return _weighted_min_max_sql(weights, value_template, "join_time_ms is not null")


def source_mix_sql(engagements: str) -> str:
    return f"""select *, {percent("plays", "sum(plays) over (partition by day_date)")} as pct_share
    from (select occurred_at::date as day_date, play_source, count(*) as plays
        from {engagements} where {IS_PLAY} group by all)"""


DISCOVERY_FUNNEL = f"""
select date_trunc('hour', occurred_at) as hr, surface, surface_missing, row_id, position, {FUNNEL_COUNTS},
    {CLICK_RATE} as ctr, {CONVERSION_RATE} as cvr_click_to_play,
    median(conversion_latency_sec) filter (where conversion_latency_sec != 0) as median_time_to_play_sec
from {tile_browse_pairs()} group by all"""

EXPOSURE_DECAY = f"""
select exposure_seq, {FUNNEL_COUNTS}, {CLICK_RATE} as ctr, {rate(CONVERSIONS, "count(*)")} as conv_rate
from {NUMBERED_EXPOSURES} group by all"""

NOTIFICATION_TO_PLAY = f"""
select *, {rate("notif_opened", "notif_sent")} as open_rate, {rate("notif_cta_clicked", "notif_sent")} as cta_rate,
    {rate("plays_within_24h", "notif_sent")} as play_rate_from_sent,
    {rate("plays_within_24h", "notif_cta_clicked")} as play_rate_from_cta
from (
    select n.occurred_at::date as sent_date, count(*) as notif_sent, count(opened_ts) as notif_opened,
        {count_where("cta_clicked")} as notif_cta_clicked, count(e.event_id) as plays_within_24h,
        median(epoch_us(e.occurred_at) // 60000000 - epoch_us(n.occurred_at) // 60000000) as median_minutes_to_play
    from notification_event n left join (from engagement_event where action = 'play') e
        on e.user_id = n.user_id and epoch_us(e.occurred_at) - epoch_us(n.occurred_at) between 0 and 86400000000
    group by all)"""

FRICTION_HEATMAP = f"""
select occurred_at::date as day_date, ifnull(device_model, 'unknown') as device_model,
    s.device_model is null as device_missing, ifnull(country, 'unknown') as country,
    s.country is null as country_missing, avg(friction) as avg_friction_score, count(*) as sessions
from (select *, {friction()} as friction from stream_session) s group by all"""

PLAY_SOURCE_MIX = source_mix_sql(attributed_engagements())

MICRO_INTENT = f"""
select day_date, surface, row_id, position, {FUNNEL_COUNTS}, {CLICK_RATE} as ctr,
    {CONVERSION_RATE} as cvr_click_to_play, avg(dwell_ms) filter (where dwell_ms != 0) as avg_dwell_ms,
    avg(preview_watch_ms) filter (where preview_watch_ms != 0) as avg_preview_watch_ms
from {tile_browse_pairs()} group by all"""

FRICTION_ADJUSTED_CVR = f"""
select day_date, surface, row_id, position, {FUNNEL_COUNTS}, {CLICK_RATE} as ctr, {CONVERSION_RATE} as cvr,
    round((sum(if(conversion_flag, credit, 0)) / nullif({CLICKS}, 0))::decimal(30, 12), 4)::double as cvr_adj_friction,
    avg(friction) as avg_friction_score
from (
    select t.*, {friction("ifnull({}, 0)")} as friction,
        case when friction < 0 then 1 when friction > 1 then 0 else 1 - friction end as credit
    from {tile_browse_pairs()} t left join stream_session s on {near("s", 300)})
group by all"""

TIME_TO_VALUE = f"""
with first_touches as (
    select user_id, occurred_at::date as day_date, min(epoch_us(occurred_at)) // 60000000 as touch_minute
    from (from browse_event union all by name from search_event
        union all by name from tile_impression union all by name from notification_event)
    group by all),
first_plays as (
    select user_id, occurred_at::date as day_date, min(epoch_us(occurred_at)) // 60000000 as play_minute
    from engagement_event where {IS_PLAY} group by all)
select day_date, count(*) as touched_users, count(play_minute) as users_with_play,
    {rate("sum(play_minute - touch_minute)", "count(play_minute)", 2)} as avg_minutes_to_value,
    {rate("count(play_minute)", "count(*)")} as same_day_touch_to_play_rate
from first_touches left join first_plays using (user_id, day_date) group by all"""

_QUALITY_SCORE = _weighted_min_max_sql(
    {"ctr": 0.4, "cvr": 0.4, "avg_dwell_ms": 0.1, "avg_preview_ms": 0.1}
)

SLOT_QUALITY = f"""
with rates as (
    select surface, surface_missing, row_id, position, {CLICK_RATE} as ctr, {CONVERSION_RATE} as cvr
    from {tile_browse_pairs()} group by all),
times as (
    select surface, row_id, position, avg(avg_dwell_ms) filter (where avg_dwell_ms != 0) as dwell,
        avg(avg_preview_watch_ms) filter (where avg_preview_watch_ms != 0) as preview
    from ({MICRO_INTENT}) group by all),
slots as (
    select rates.*, ifnull(dwell, 0) as avg_dwell_ms, ifnull(preview, 0) as avg_preview_ms
    from rates left join times using (surface, row_id, position))
select * exclude (score), round(score, 4)::double as slot_quality_score,
    dense_rank() over (order by round(score, 9) desc nulls first) as quality_rank
from (select *, {_QUALITY_SCORE}::decimal(30, 12) as score from slots)"""

RENEWAL_COHORT = f"""
select *, {rate("renewals", "cohort_size_or_obs")} as renewal_rate
from (
    select cohort_month, date_diff('month', cohort_month, occurred_at::date) as month_num,
        count(distinct user_id) as cohort_size_or_obs, count(distinct user_id) filter (where renewal_flag) as renewals
    from commerce_event join (
        select user_id, date_trunc('month', min(occurred_at))::date as cohort_month from commerce_event
        where flow_step in ('subscribe', 'purchase', 'trial_start') group by all) using (user_id)
    where month_num >= 0 group by all)"""
