"""Metrics for comparing experiment variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.measures import alias_columns, totals
from viewlake.operators.joins import lookup_join
from viewlake.plans.kpis.discovery import FUNNEL_COUNTS, VISIT_KEY, funnel_counts

_VARIANT_KEY = ["experiment_id", "variant"]


def experiment_readout(sessions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute click-through and conversion rates per experiment and variant from the tiles of exposed visits.

    Impressions from the same user are not independent, so the standard error is computed from per-user
    click-through rates. Tiles are pre-aggregated per visit before the join.
    """
    exposures = sessions.select(*_VARIANT_KEY, *VISIT_KEY).dropna().distinct()
    visit_metrics = tiles.groupBy(*VISIT_KEY).agg(
        *alias_columns(funnel_counts(F.lit(1)))
    )
    user_metrics = (
        lookup_join(exposures, visit_metrics, VISIT_KEY)
        .groupBy(*_VARIANT_KEY, "user_id")
        .agg(F.count("*").alias("visits"), *totals(*FUNNEL_COUNTS))
    )
    user_ctr = F.try_divide("clicks", "impressions")
    return user_metrics.groupBy(*_VARIANT_KEY).agg(
        *totals("visits"),
        F.count("*").alias("users"),
        *totals(*FUNNEL_COUNTS),
        F.try_divide(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
        F.try_divide(F.sum("conversions"), F.sum("clicks")).alias("cvr"),
        F.avg(user_ctr).alias("mean_user_ctr"),
        F.try_divide(F.stddev_samp(user_ctr), F.sqrt(F.count(user_ctr))).alias(
            "user_ctr_stderr"
        ),
    )
