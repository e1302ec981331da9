"""Entry points that compute each KPI product from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.plans.kpis.products import Kpis
from viewlake.sources.dataset import Dataset


def discovery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impression-to-click-to-play funnel per hour, surface and slot."""
    return Kpis(Dataset(spark, data_dir)).discovery_funnel()


def exposure_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click and conversion rates by the number of times the user has been shown the title."""
    return Kpis(Dataset(spark, data_dir)).exposure_decay()


def notification_to_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel of notifications sent, opened, clicked and followed by a play."""
    return Kpis(Dataset(spark, data_dir)).notification_to_play()


def friction_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean playback friction per day, device model and country."""
    return Kpis(Dataset(spark, data_dir)).friction_heatmap()


def play_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily plays by attributed source."""
    return Kpis(Dataset(spark, data_dir)).play_source_mix()


def micro_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean dwell and preview times with click and conversion rates, per day, surface and slot."""
    return Kpis(Dataset(spark, data_dir)).micro_intent()


def friction_adjusted_cvr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate per day, surface and slot, discounted by playback friction."""
    return Kpis(Dataset(spark, data_dir)).friction_adjusted_cvr()


def time_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day touch-to-play rate and the mean time from first touch to first play."""
    return Kpis(Dataset(spark, data_dir)).time_to_value()


def slot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each slot by CTR, CVR, dwell time and preview time."""
    return Kpis(Dataset(spark, data_dir)).slot_quality()


def renewal_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly renewal curve for each sign-up cohort."""
    return Kpis(Dataset(spark, data_dir)).renewal_cohort()
