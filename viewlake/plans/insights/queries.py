"""Entry points that run the insights jobs on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.events import (
    BROWSE,
    COMMERCE,
    ENGAGEMENT,
    NOTIFICATION,
    SEARCH,
    SESSION,
    TILE,
    EventKind,
)
from viewlake.plans.insights import (
    capacity,
    estimates,
    experiments,
    friction_effects,
    identity,
    multi_touch,
    scorecards,
    slots,
)
from viewlake.session import create_scratch_folder
from viewlake.sources.dataset import Dataset
from viewlake.sources.store import Store


def _read_event_tables(
    spark: SparkSession, data_dir: str, *kinds: EventKind
) -> list[DataFrame]:
    tables = Dataset(spark, data_dir)
    return [tables[kind.table] for kind in kinds]


def discovery_funnel_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily slot funnel without double counting."""
    return slots.nearest_surface_funnel(
        *_read_event_tables(spark, data_dir, TILE, BROWSE)
    )


def slot_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each slot's effect on clicks, controlling for the appeal of the titles shown in it."""
    return slots.position_bias(*_read_event_tables(spark, data_dir, TILE))


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through and conversion rates per experiment and variant, with the user-level CTR standard error."""
    return experiments.experiment_readout(
        *_read_event_tables(spark, data_dir, SESSION, TILE)
    )


def search_to_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each search query returns no results, gets a click and leads to a play."""
    return scorecards.search_to_play(
        *_read_event_tables(spark, data_dir, SEARCH, ENGAGEMENT)
    )


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notifications opened, clicked and followed by a play, per campaign and channel."""
    return scorecards.campaign_conversion(
        *_read_event_tables(spark, data_dir, NOTIFICATION, ENGAGEMENT)
    )


def checkout_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly checkout funnel and net revenue per plan and currency."""
    return scorecards.checkout_revenue(*_read_event_tables(spark, data_dir, COMMERCE))


def title_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scorecard row per title."""
    return scorecards.title_performance(
        *_read_event_tables(spark, data_dir, TILE, SEARCH, ENGAGEMENT, SESSION)
    )


def friction_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly friction with the conversion rate zero to six hours later."""
    return friction_effects.compute_lagged_correlation(
        *_read_event_tables(spark, data_dir, SESSION, TILE)
    )


def friction_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each friction measure's effect on viewing time by ordinary least squares."""
    return friction_effects.fit_weights(*_read_event_tables(spark, data_dir, SESSION))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily sketches."""
    summary_store = Store(spark, create_scratch_folder(spark, "summaries"))
    estimates.write_daily_user_sketches(Dataset(spark, data_dir), summary_store)
    return estimates.estimate_rolling_active_users(
        summary_store.read(estimates.DAILY_USER_SKETCHES_TABLE)
    )


def approx_time_to_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 click-to-play latency per surface and slot."""
    return estimates.estimate_time_to_play_quantiles(
        *_read_event_tables(spark, data_dir, TILE, BROWSE)
    )


def approx_hot_publish_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys in the tile impressions for each candidate message key field."""
    return estimates.find_hot_publish_keys(*_read_event_tables(spark, data_dir, TILE))


def household_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared devices or households."""
    return identity.resolve_identity_groups(
        *_read_event_tables(spark, data_dir, SESSION)
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute plays to channels by removal effect, the drop in conversion when a channel is removed."""
    return multi_touch.compute_removal_effects(
        multi_touch.count_channel_transitions(Dataset(spark, data_dir))
    )


def playback_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playback count, peak concurrency and seconds streamed per hour."""
    return capacity.hourly_concurrency(Dataset(spark, data_dir)[SESSION.table])
