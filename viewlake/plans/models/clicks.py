"""Predict a tile's click probability from its slot, dwell time and preview watch time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.times import timestamp_literal
from viewlake.plans.models.classifier import Classifier
from viewlake.sources.store import Store

# Durations are converted to log seconds to dampen outliers, then rounded to the nearest 0.25 to keep
# the number of distinct examples low at any table size. A zero duration means "not measured".
CLICK_MODEL = Classifier(
    features={
        "in_row": "row_id",
        "at_position": "string(position)",
        "in_slot": "row_id || '/' || position",
        "has_dwell": "double(dwell_ms > 0)",
        "log_dwell": "rint(4 * ln(dwell_ms / 1000)) / 4",
        "has_preview": "double(preview_watch_ms > 0)",
        "log_preview": "rint(4 * ln(preview_watch_ms / 1000)) / 4",
    },
    label="clicked",
    output="click_probability",
    penalty=0.002,
)


def train_and_score_clicks(
    tiles_df: DataFrame, store: Store, split_time: date | datetime
) -> DataFrame:
    """Train on impressions before ``split_time``, then score and evaluate the later ones with the saved model."""
    is_train = F.col("occurred_at") < timestamp_literal(split_time)
    CLICK_MODEL.train(tiles_df.filter(is_train), store)
    scored_df = CLICK_MODEL.score(
        tiles_df.filter(~is_train), store, keep=["event_id", "clicked"]
    )
    CLICK_MODEL.evaluate(scored_df, store)
    return scored_df
