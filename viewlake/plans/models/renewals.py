"""Predict a new subscriber's renewal probability from the features available at sign-up."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.events import SIGN_UP_STEPS
from viewlake.functions.times import timestamp_literal, to_micros
from viewlake.operators.intervals import TimeWindow, flag_events_in_window
from viewlake.plans.models.classifier import Classifier
from viewlake.session import materialize
from viewlake.sources.store import Store

RENEWAL_WINDOW = timedelta(days=45)

RENEWAL_MODEL = Classifier(
    features={
        "by_step": "flow_step",
        "on_plan": "plan_type",
        "paid_by": "payment_method",
        "has_promo": "double(promo_code is not null)",
    },
    label="renewed",
    output="renewal_probability",
    penalty=0.02,
)


def label_sign_ups(commerce_df: DataFrame) -> DataFrame:
    """Label each user's first sign-up with whether a renewal followed within `RENEWAL_WINDOW`."""
    events_df = commerce_df.dropna(subset=["user_id", "occurred_at"])
    first_event = F.min(
        F.struct(
            "occurred_at",
            "event_id",
            "flow_step",
            "plan_type",
            "payment_method",
            "promo_code",
        )
    )
    sign_ups_df = (
        events_df.filter(F.col("flow_step").isin(*SIGN_UP_STEPS))
        .groupBy("user_id")
        .agg(first_event.alias("first"))
    )
    strictly_after = TimeWindow(before=-timedelta(microseconds=1), after=RENEWAL_WINDOW)
    renewals_df = events_df.filter("renewal_flag")
    return flag_events_in_window(
        sign_ups_df.select("user_id", "first.*"),
        renewals_df,
        ["user_id"],
        strictly_after,
        "renewed",
    )


def train_and_score_renewals(
    commerce_df: DataFrame, store: Store, split_time: date | datetime
) -> DataFrame:
    """Train on sign-ups before ``split_time`` and score the later ones with the saved model.

    Evaluation includes only sign-ups whose renewal window has closed by the latest event in the data.
    """
    subscribers_df = materialize(label_sign_ups(commerce_df))
    is_train = F.col("occurred_at") < timestamp_literal(split_time)
    RENEWAL_MODEL.train(subscribers_df.filter(is_train), store)
    scored_df = RENEWAL_MODEL.score(
        subscribers_df.filter(~is_train),
        store,
        keep=["user_id", "occurred_at", "renewed"],
    )

    event_micros = F.unix_micros("occurred_at")
    max_event_micros = commerce_df.agg(F.max(event_micros)).first()[0]
    RENEWAL_MODEL.evaluate(
        scored_df.filter(
            event_micros + to_micros(RENEWAL_WINDOW) <= F.lit(max_event_micros)
        ),
        store,
    )
    return scored_df.selectExpr(
        "user_id", "occurred_at as signed_up_at", "renewed", "renewal_probability"
    )
