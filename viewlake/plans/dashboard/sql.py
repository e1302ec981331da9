"""DuckDB reference SQL for testing the dashboard queries over their default date range."""

from viewlake.functions.sql import IS_PLAY, count_where
from viewlake.plans.gold.sql import DIM_USER, STAR_EVENTS
from viewlake.plans.kpis import sql as kpis

_IN_RANGE = "between '2025-05-20' and '2025-06-19'"
_IN_PRIOR = "between '2025-04-19' and '2025-05-19'"
_FUNNEL = f"(from ({kpis.DISCOVERY_FUNNEL}) where hr::date {_IN_RANGE})"
_MICRO = f"(from ({kpis.MICRO_INTENT}) where day_date {_IN_RANGE})"
_ADJUSTED = f"(from ({kpis.FRICTION_ADJUSTED_CVR}) where day_date {_IN_RANGE})"
_SLOT_ORDER = "surface, row_id nulls last, position nulls last"

DASHBOARD_DATE_RANGES = f"""
select *, start_date - (end_date - start_date)::int - 1 as prior_start, start_date - 1 as prior_end
from (select ifnull(min(occurred_at)::date, '2025-05-20') as min_date,
        ifnull(max(occurred_at)::date, '2025-06-19') as max_date from {STAR_EVENTS}),
    lateral (values
        ('last_7_days', max_date - 7, max_date),
        ('last_30_days', max_date - 30, max_date),
        ('last_90_days', max_date - 90, max_date),
        ('this_month', date_trunc('month', max_date)::date, max_date),
        ('last_month', date_trunc('month', max_date - day(max_date)::int)::date, max_date - day(max_date)::int),
        ('custom', greatest(min_date, max_date - 30), max_date)) presets(preset, start_date, end_date)"""

_ACTIVITY = f"""(select user_id, occurred_at::date as day_date, 'sessions' as tally from stream_session
    union all select user_id, occurred_at::date, 'plays' from engagement_event where {IS_PLAY})"""
_COMPARISONS = ", ".join(
    f"""{count_where(f"tally = '{metric}' and day_date {_IN_RANGE}")} as {metric},
    {count_where(f"tally = '{metric}' and day_date {_IN_PRIOR}")} as prior_{metric},
    100 * ({metric} - prior_{metric}) / nullif(prior_{metric}, 0) as {metric}_delta_pct"""
    for metric in ("sessions", "plays")
)

DASHBOARD_HEADLINE = f"""
select {_COMPARISONS}, (select avg(slot_quality_score) from ({kpis.SLOT_QUALITY})) as avg_slot_quality
from {_ACTIVITY}"""

DASHBOARD_COUNTRY_HEADLINE = f"""
with users as (from ({DIM_USER}) where user_id is not null)
select ifnull(country, 'unknown') as country, {_COMPARISONS}
from (from {_ACTIVITY} left join users using (user_id) union all by name select 'unknown' as country)
group by 1"""

DASHBOARD_FUNNEL_EXTRACT = (
    f"from {_FUNNEL} order by hr desc, {_SLOT_ORDER}, surface_missing limit 20000"
)
DASHBOARD_MICRO_EXTRACT = (
    f"from {_MICRO} order by day_date desc, ctr desc, {_SLOT_ORDER}"
)
DASHBOARD_FRICTION_EXTRACT = f"from {_ADJUSTED} order by day_date desc, {_SLOT_ORDER}"


def _totals_sql(*columns: str) -> str:
    return ", ".join(
        f"ifnull(sum({column}), 0)::bigint as {column}" for column in columns
    )


def _top_surface_sql(rate_column: str) -> str:
    return f"""(select surface from funnel where {rate_column} is not null group by surface
        order by round(avg({rate_column}), 9) desc, surface limit 1)"""


DASHBOARD_FUNNEL_SUMMARY = f"""
with funnel as {_FUNNEL}
select {_totals_sql("impressions", "clicks", "conversions")}, avg(ctr) as avg_ctr, avg(cvr_click_to_play) as avg_cvr,
    median(median_time_to_play_sec) as median_time_to_play_sec,
    {_top_surface_sql("ctr")} as top_ctr_surface, {_top_surface_sql("cvr_click_to_play")} as top_cvr_surface
from funnel"""

DASHBOARD_TOP_SLOTS = f"""
select *, surface || ' - ' || row_id || '/' || position as slot
from (select surface, row_id, position, {_totals_sql("impressions")}, avg(ctr) as avg_ctr, avg(cvr_click_to_play) as avg_cvr
    from {_FUNNEL} group by all)
where impressions > 50
order by round(avg_cvr, 9) desc nulls first, round(avg_ctr, 9) desc nulls first, {_SLOT_ORDER} limit 30"""

DASHBOARD_TOP_SLOTS_SUMMARY = f"""
select count(*) as slots, {_totals_sql("impressions")}, avg(avg_ctr) as avg_ctr, avg(avg_cvr) as avg_cvr
from ({DASHBOARD_TOP_SLOTS})"""

DASHBOARD_DECAY_SUMMARY = f"""
select avg(conv_rate) as avg_conv_rate, max(exposure_seq) as max_exposures, {_totals_sql("impressions", "conversions")}
from ({kpis.EXPOSURE_DECAY})"""

DASHBOARD_SLOT_SCORECARD = f"""
select *, surface || ' - Row ' || row_id || ' / Pos ' || position as slot,
    avg(slot_quality_score) over () as mean_score, avg(ctr) over () as mean_ctr, avg(cvr) over () as mean_cvr
from (select row_number() over (order by quality_rank, {_SLOT_ORDER}, surface_missing) as place, *
    from ({kpis.SLOT_QUALITY}))
where place <= 50"""

DASHBOARD_MICRO_BY_SURFACE = f"""
select surface, avg(avg_dwell_ms) as avg_dwell_ms, avg(avg_preview_watch_ms) as avg_preview_watch_ms,
    avg(ctr) as avg_ctr, avg(cvr_click_to_play) as avg_cvr
from {_MICRO} group by all"""

DASHBOARD_TIME_TO_VALUE_SUMMARY = f"""
select {_totals_sql("touched_users", "users_with_play")}, avg(same_day_touch_to_play_rate) as avg_touch_to_play_rate,
    avg(avg_minutes_to_value) as avg_minutes_to_value
from ({kpis.TIME_TO_VALUE}) where day_date {_IN_RANGE}"""

DASHBOARD_CVR_TREND = f"""
select day_date, unnest(['CVR (unadjusted)', 'CVR (friction-adjusted)']) as metric,
    unnest([avg(cvr), avg(cvr_adj_friction)]) as rate
from {_ADJUSTED} group by day_date"""

DASHBOARD_FRICTION_TREND = f"""
select *, min(avg_friction_score) over () as range_min, avg(avg_friction_score) over () as range_mean,
    max(avg_friction_score) over () as range_max
from (select day_date, avg(avg_friction_score) as avg_friction_score from {_ADJUSTED} group by all)"""

DASHBOARD_SURFACE_BREAKDOWN = f"""
select surface, avg(avg_friction_score) as avg_friction_score, avg(cvr) as cvr,
    avg(cvr_adj_friction) as cvr_adj_friction, {_totals_sql("impressions")}
from {_ADJUSTED} group by all order by 4 desc nulls last, surface"""

DASHBOARD_EXPERIENCE_SUMMARY = f"""
from (select avg(cvr) as avg_cvr_over_days, avg(adjusted) as avg_cvr_adj_over_days
    from (select avg(cvr) as cvr, avg(cvr_adj_friction) as adjusted from {_ADJUSTED} group by day_date))
positional join (
    select avg(cvr_adj_friction) as avg_cvr_adj_over_surfaces, avg(avg_friction_score) as avg_friction_over_surfaces
    from ({DASHBOARD_SURFACE_BREAKDOWN}))"""

PANELS = {
    "date_ranges": DASHBOARD_DATE_RANGES,
    "headline": DASHBOARD_HEADLINE,
    "country_headline": DASHBOARD_COUNTRY_HEADLINE,
    "funnel_extract": DASHBOARD_FUNNEL_EXTRACT,
    "funnel_summary": DASHBOARD_FUNNEL_SUMMARY,
    "top_slots": DASHBOARD_TOP_SLOTS,
    "decay_summary": DASHBOARD_DECAY_SUMMARY,
    "slot_scorecard": DASHBOARD_SLOT_SCORECARD,
    "micro_by_surface": DASHBOARD_MICRO_BY_SURFACE,
    "time_to_value_summary": DASHBOARD_TIME_TO_VALUE_SUMMARY,
    "cvr_trend": DASHBOARD_CVR_TREND,
    "friction_trend": DASHBOARD_FRICTION_TREND,
    "surface_breakdown": DASHBOARD_SURFACE_BREAKDOWN,
}

DASHBOARD_REFRESH = " union all ".join(
    f"select '{name}' as panel, count(*) as row_count from ({query})"
    for name, query in PANELS.items()
)
