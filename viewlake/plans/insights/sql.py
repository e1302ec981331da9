"""DuckDB reference queries used to test the exact analyses."""

from viewlake.functions.sql import (
    CLICK_RATE,
    CONVERSION_RATE,
    FUNNEL_COUNTS,
    IS_PLAY,
    count_where,
    near,
    rate,
)
from viewlake.plans.kpis.sql import friction


def _followed_by_play_sql(
    play_filter: str, window_seconds: int, join_condition: str = "true"
) -> str:
    return f"""exists (from engagement_event e where {play_filter} and e.user_id = x.user_id and {join_condition}
        and e.occurred_at between x.occurred_at and x.occurred_at + interval {window_seconds} second)"""


DISCOVERY_FUNNEL_NEAREST = f"""
select occurred_at::date as day_date, ifnull(surface, 'unknown') as surface, row_id, position, {FUNNEL_COUNTS},
    {CLICK_RATE} as ctr, {CONVERSION_RATE} as cvr
from (select t.*, b.surface from tile_impression t left join browse_event b on {near("b", 120)}
    qualify row_number() over (partition by t.event_id
        order by abs(epoch_us(b.occurred_at) - epoch_us(t.occurred_at)), b.occurred_at, b.event_id) = 1)
group by all"""

EXPERIMENT_READOUT = f"""
select experiment_id, variant, sum(visits)::bigint as visits, count(*) as users, sum(shown)::bigint as impressions,
    sum(taken)::bigint as clicks, sum(converted)::bigint as conversions,
    sum(taken) / nullif(sum(shown), 0) as ctr, sum(converted) / nullif(sum(taken), 0) as cvr,
    avg(taken / nullif(shown, 0)) as mean_user_ctr,
    stddev_samp(taken / nullif(shown, 0)) / sqrt({count_where("shown > 0")}) as user_ctr_stderr
from (
    select experiment_id, variant, user_id, count(distinct session_id) as visits, count(event_id) as shown,
        {count_where("clicked")} as taken, {count_where("conversion_flag")} as converted
    from (from (select distinct experiment_id, variant, user_id, session_id from stream_session)
        where columns(*) is not null)
    left join tile_impression using (user_id, session_id) group by all)
group by all"""

SEARCH_TO_PLAY = f"""
select lower(trim(query, ' ')) as search_text, count(*) as searches, count(distinct user_id) as users,
    {count_where("results_returned = 0")} as zero_results, count(clicked_content_id) as clicks,
    {count_where(_followed_by_play_sql(IS_PLAY, 60, "e.content_id = x.clicked_content_id"))} as played,
    median(latency_ms) as median_latency_ms
from search_event x group by all"""

CAMPAIGN_CONVERSION = f"""
select *, {rate("played", "sent")} as play_rate
from (
    select campaign_id, channel, count(*) as sent, count(opened_ts) as opened,
        {count_where("cta_clicked")} as cta_clicks,
        {count_where(_followed_by_play_sql("action = 'play'", 86400))} as played,
        {count_where(_followed_by_play_sql("action = 'play'", 86400, "e.content_id = x.content_targeted_id"))} as played_target
    from notification_event x group by all)"""

CHECKOUT_REVENUE = f"""
select date_trunc('month', occurred_at)::date as month, plan_type, currency,
    {count_where("flow_step = 'view_pricing'")} as pricing_views,
    {count_where("flow_step = 'start_checkout'")} as checkouts,
    {count_where("flow_step = 'payment_attempt'")} as payment_attempts,
    count(failure_reason) filter (where flow_step = 'payment_attempt') as failed_attempts,
    {count_where("flow_step = 'success'")} as successes, {count_where("flow_step = 'refund'")} as refunds,
    count(distinct user_id) filter (where flow_step = 'success') as paying_users,
    sum(ifnull(amount_cents, 0) * case flow_step when 'success' then 1 when 'refund' then -1 else 0 end)::bigint
        as net_cents
from commerce_event group by all"""

TITLE_PERFORMANCE = f"""
select *, {rate("clicks", "impressions")} as ctr
from (
    select content_id, count(is_tile) as impressions, count(distinct user_id) filter (where is_tile) as users_reached,
        {count_where("clicked")} as clicks, {count_where("conversion_flag")} as conversions,
        count(clicked_content_id) as search_clicks, {count_where(IS_PLAY)} as plays, count(is_session) as sessions,
        ifnull(sum(duration_sec), 0)::bigint as watch_seconds
    from (select *, true as is_tile from tile_impression union all by name from engagement_event
        union all by name select *, clicked_content_id as content_id from search_event
        union all by name select *, true as is_session from stream_session)
    where content_id is not null group by all)"""

FRICTION_LEAD_CORRELATION = f"""
with frictions as (
    select epoch_us(occurred_at) // 3600000000 as friction_hour, avg(friction) as friction
    from (select *, {friction()} as friction from stream_session) where friction is not null group by all),
rates as (
    select epoch_us(occurred_at) // 3600000000 as rate_hour, {FUNNEL_COUNTS}, conversions / clicks as cvr
    from tile_impression group by 1 having clicks > 0)
select lag_hours::int as lag_hours, count(cvr) as hour_pairs,
    if(count(distinct friction) > 1 and count(distinct cvr) > 1, corr(friction, cvr), null) as correlation
from range(7) lags(lag_hours)
left join (frictions join rates on rate_hour between friction_hour and friction_hour + 6)
    on rate_hour - friction_hour = lag_hours
group by all"""


def _bias_iteration_sql(previous_cte: str) -> str:
    return f"""(with appeals as (
            select content_id, ifnull(count(*) filter (where clicked) / nullif(sum(bias), 0), 0) as appeal
            from shown join {previous_cte} using (row_id, position) group by all)
        select row_id, position, count(*) as impressions, {count_where("clicked")} as clicks,
            ifnull(clicks / nullif(sum(appeal), 0), 0) as bias
        from shown join appeals using (content_id) group by row_id, position)"""


SLOT_POSITION_BIAS = f"""
with shown as (from tile_impression where content_id is not null and row_id is not null and position is not null),
fit_0 as (select distinct row_id, position, 1::double as bias from shown),
{", ".join(f"fit_{step + 1} as materialized {_bias_iteration_sql(f'fit_{step}')}" for step in range(10))}
select row_id, position, impressions, clicks, bias / nullif(max(bias) over (), 0) as relative_bias from fit_10"""

HOUSEHOLD_IDENTITY_GROUPS = """
with recursive uses as (
    select user_id, 'device:' || nullif(device_id, '') as link from stream_session where user_id is not null
    union select user_id, 'household:' || nullif(household_id, '') from stream_session where user_id is not null),
neighbours as (select distinct a.user_id as one, b.user_id as other from uses a join uses b using (link)),
reached(user_id, member) as (
    select user_id, user_id from uses union select user_id, other from reached join neighbours on member = one)
select user_id, min(member) as group_id, count(*) as group_size from reached group by all"""

PLAYBACK_CONCURRENCY = """
with parts as (
    select hour_start, greatest(start_ts, hour_start) as began, least(end_ts, hour_start + interval 1 hour) as ended
    from (select *, unnest(range(date_trunc('hour', start_ts), end_ts, interval 1 hour)) as hour_start
        from stream_session where end_ts > start_ts)),
levels as (
    select hour_start, instant, count(*) as running
    from (select distinct hour_start, began as instant from parts) join parts using (hour_start)
    where began <= instant and instant < ended group by all)
select hour_start, playbacks, running as peak_playbacks, instant as peak_at, streamed_seconds
from levels join (
    select hour_start, count(*) as playbacks, sum(epoch_us(ended) - epoch_us(began)) / 1e6 as streamed_seconds
    from parts group by all) using (hour_start)
qualify row_number() over (partition by hour_start order by running desc, instant) = 1"""
