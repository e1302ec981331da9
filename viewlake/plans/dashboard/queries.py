"""Entry points for running dashboard panel queries against a directory of tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewlake.functions.times import DateRange
from viewlake.plans.dashboard import filters, panels
from viewlake.plans.dashboard.refresh import refresh_dashboard
from viewlake.plans.kpis.products import Kpis
from viewlake.session import materialize, create_scratch_folder
from viewlake.sources.dataset import Dataset

log = logging.getLogger(__name__)

# Default date range, fixed so that results are reproducible.
PERIOD = DateRange(date(2025, 5, 20), date(2025, 6, 19))


def _load_kpis(
    spark: SparkSession, data_dir: str, period: DateRange | None = None
) -> Kpis:
    return Kpis(Dataset(spark, data_dir), period)


def dashboard_date_ranges(
    spark: SparkSession, data_dir: str, run_date: date = PERIOD.end
) -> DataFrame:
    """Return the dataset's date bounds and each date range preset with its prior period."""
    return filters.date_ranges(Dataset(spark, data_dir), run_date)


def dashboard_headline(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return session and play counts compared with the prior period, plus the mean slot quality."""
    kpis = _load_kpis(spark, data_dir)
    return filters.headline(kpis.tables, kpis.slot_quality(), period)


def dashboard_country_headline(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return session and play counts for each country filter option."""
    return filters.country_headline(Dataset(spark, data_dir), period)


def dashboard_funnel_extract(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return the latest 20,000 rows of the hourly funnel."""
    return panels.funnel_extract(_load_kpis(spark, data_dir, period).discovery_funnel())


def dashboard_funnel_summary(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return funnel totals, mean rates and the top surfaces."""
    return panels.funnel_summary(
        materialize(_load_kpis(spark, data_dir, period).discovery_funnel())
    )


def dashboard_top_slots(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return the top 30 slots by conversion rate and log their count, impressions and mean rates."""
    top_slots_df = materialize(
        panels.top_slots(_load_kpis(spark, data_dir, period).discovery_funnel())
    )
    log.info(
        "Best converting slots: %s",
        panels.summarize_top_slots(top_slots_df).first().asDict(),
    )
    return top_slots_df


def dashboard_top_slots_summary(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return the count, total impressions and mean rates of the top 30 slots by conversion rate."""
    return panels.summarize_top_slots(
        panels.top_slots(_load_kpis(spark, data_dir, period).discovery_funnel())
    )


def dashboard_decay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the exposure decay curve."""
    return panels.decay_summary(_load_kpis(spark, data_dir).exposure_decay())


def dashboard_slot_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 slots by quality rank with their mean score and rates."""
    return panels.slot_scorecard(_load_kpis(spark, data_dir).slot_quality())


def dashboard_micro_extract(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = PERIOD,
    limit: int | None = None,
) -> DataFrame:
    """Return the period's micro intent rows, sorted by date and then click-through rate, both descending."""
    return panels.build_daily_extract(
        _load_kpis(spark, data_dir, period).micro_intent(), "ctr", limit=limit
    )


def dashboard_micro_by_surface(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return mean dwell time, preview time and rates per surface."""
    return panels.micro_by_surface(_load_kpis(spark, data_dir, period).micro_intent())


def dashboard_time_to_value_summary(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return totals and means of the time-to-value metrics."""
    return panels.time_to_value_summary(
        _load_kpis(spark, data_dir, period).time_to_value()
    )


def dashboard_friction_extract(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = PERIOD,
    limit: int | None = None,
) -> DataFrame:
    """Return the period's friction-adjusted conversion rows, sorted by date descending."""
    return panels.build_daily_extract(
        _load_kpis(spark, data_dir, period).friction_adjusted_cvr(), limit=limit
    )


def dashboard_cvr_trend(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return daily unadjusted and friction-adjusted conversion rates in long format."""
    return panels.cvr_trend(_load_kpis(spark, data_dir, period).friction_adjusted_cvr())


def dashboard_friction_trend(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return the daily mean friction score with its minimum, mean and maximum over the period."""
    return panels.friction_trend(
        _load_kpis(spark, data_dir, period).friction_adjusted_cvr()
    )


def dashboard_surface_breakdown(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Return the friction score and the unadjusted and adjusted conversion rates per surface."""
    return panels.surface_breakdown(
        _load_kpis(spark, data_dir, period).friction_adjusted_cvr()
    )


def dashboard_experience_summary(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Average the unadjusted and adjusted CVR across days, and the adjusted CVR and friction across surfaces."""
    return panels.experience_summary(
        _load_kpis(spark, data_dir, period).friction_adjusted_cvr()
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, period: DateRange = PERIOD
) -> DataFrame:
    """Write all thirteen panels to a new scratch store and return their row counts."""
    return refresh_dashboard(
        spark,
        data_dir,
        create_scratch_folder(spark, "dashboard"),
        period,
        run_date=period.end,
    )
