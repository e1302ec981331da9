"""Run the models on a directory of tables. Each model is saved with its metrics in a new scratch store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewlake.events import COMMERCE, ENGAGEMENT, TILE
from viewlake.plans.models.clicks import train_and_score_clicks
from viewlake.plans.models.recommendations import train_and_recommend
from viewlake.plans.models.renewals import train_and_score_renewals
from viewlake.session import create_scratch_folder
from viewlake.sources.dataset import Dataset
from viewlake.sources.store import Store

# Default train/test split dates, fixed for reproducibility.
BEHAVIOUR_SPLIT = date(2025, 6, 12)
SIGN_UP_SPLIT = date(2025, 1, 1)


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "model"))


def tile_click_model(
    spark: SparkSession, data_dir: str, split_date: date = BEHAVIOUR_SPLIT
) -> DataFrame:
    """Return the click probability of each impression on or after ``split_date``."""
    return train_and_score_clicks(
        Dataset(spark, data_dir)[TILE.table], _create_scratch_store(spark), split_date
    )


def renewal_propensity(
    spark: SparkSession, data_dir: str, split_date: date = SIGN_UP_SPLIT
) -> DataFrame:
    """Return the renewal probability of each user who signed up on or after ``split_date``."""
    return train_and_score_renewals(
        Dataset(spark, data_dir)[COMMERCE.table],
        _create_scratch_store(spark),
        split_date,
    )


def title_recommendations(
    spark: SparkSession, data_dir: str, split_date: date = BEHAVIOUR_SPLIT
) -> DataFrame:
    """Recommend ten unplayed titles to each user with a play before ``split_date``."""
    return train_and_recommend(
        Dataset(spark, data_dir)[ENGAGEMENT.table],
        _create_scratch_store(spark),
        split_date,
    )
