"""Compute all dashboard panels for a filter selection and write them to the serving store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.times import DateRange
from viewlake.operators.frames import union_by_name
from viewlake.plans.dashboard import filters, panels
from viewlake.plans.kpis.discovery import micro_intent, slot_quality
from viewlake.plans.kpis.products import Kpis
from viewlake.plans.silver.tables import open_silver
from viewlake.session import materialize, run_concurrently
from viewlake.sources.store import Store

Panels = dict[str, DataFrame]


def refresh_dashboard(
    spark: SparkSession,
    silver_location: str,
    serving_location: str,
    dates: DateRange | str = "last_30_days",
    countries: Sequence[str] = (),
    run_date: date | None = None,
) -> DataFrame:
    """Atomically overwrite all panels from a single silver snapshot and return each panel's row count.

    ``dates`` is a date range or one of `filters.PRESETS`. ``countries`` filters only the headline's session
    and play counts. Each KPI product is computed once and reused across panels.
    """
    tables = open_silver(spark, silver_location)
    serving_store = Store(spark, serving_location)
    run_date = run_date or datetime.now(timezone.utc).date()
    period = (
        dates
        if isinstance(dates, DateRange)
        else filters.resolve_preset(tables, dates, run_date)
    )
    kpis = Kpis(tables, period).sharing_pairs()

    def build_slot_panels() -> Panels:
        daily_cells_df = materialize(kpis.over(None).daily_cells())
        quality_df = slot_quality(daily_cells_df)
        in_period = F.col("day_date").between(period.start, period.end)
        return {
            "headline": filters.headline(tables, quality_df, period, countries),
            "slot_scorecard": panels.slot_scorecard(quality_df),
            "micro_by_surface": panels.micro_by_surface(
                micro_intent(daily_cells_df.filter(in_period))
            ),
        }

    def build_funnel_panels() -> Panels:
        hourly_funnel_df = materialize(kpis.discovery_funnel())
        return {
            "funnel_extract": panels.funnel_extract(hourly_funnel_df),
            "funnel_summary": panels.funnel_summary(hourly_funnel_df),
            "top_slots": panels.top_slots(hourly_funnel_df),
        }

    def build_friction_panels() -> Panels:
        adjusted_cvr_df = materialize(kpis.friction_adjusted_cvr())
        return {
            "cvr_trend": panels.cvr_trend(adjusted_cvr_df),
            "friction_trend": panels.friction_trend(adjusted_cvr_df),
            "surface_breakdown": panels.surface_breakdown(adjusted_cvr_df),
        }

    def build_audience_panels() -> Panels:
        return {
            "date_ranges": filters.date_ranges(tables, run_date),
            "country_headline": filters.country_headline(tables, period),
            "decay_summary": panels.decay_summary(kpis.exposure_decay()),
            "time_to_value_summary": panels.time_to_value_summary(kpis.time_to_value()),
        }

    with serving_store.transaction() as txn:

        def write_panels(build_panels: Callable[[], Panels]) -> list[str]:
            panel_dfs = build_panels()
            run_concurrently(
                spark, lambda name: txn.overwrite(name, panel_dfs[name]), panel_dfs
            )
            return list(panel_dfs)

        names_by_section = run_concurrently(
            spark,
            write_panels,
            [
                build_slot_panels,
                build_funnel_panels,
                build_friction_panels,
                build_audience_panels,
            ],
        )
        txn.marks["filter"] = {
            "start": str(period.start),
            "end": str(period.end),
            "countries": list(countries),
        }

    snapshot = serving_store.snapshot()
    panel_names = [name for names in names_by_section for name in names]
    return union_by_name(
        snapshot[name].selectExpr(f"'{name}' as panel", "count(*) as row_count")
        for name in panel_names
    )
