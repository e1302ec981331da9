"""Multi-touch attribution by removal effects in a first-order Markov chain.

See Anderl et al., "Mapping the customer journey" (International Journal of Research in Marketing, 2016).
A journey consists of a user's notification, search and browse events in one UTC day, up to the first play.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.events import (
    BROWSE,
    ENGAGEMENT,
    NOTIFICATION,
    SEARCH,
    is_play,
    fill_unknown,
)
from viewlake.operators.frames import create_empty_df, create_literal_df, union_by_name
from viewlake.operators.joins import lookup_join
from viewlake.operators.numbering import with_row_number
from viewlake.plans.kpis.discovery import day_date
from viewlake.session import materialize
from viewlake.sources.dataset import Tables

_JOURNEY_KEY = ["user_id", "day_date"]
_EFFECT_SCHEMA = "channel string, removal_effect double"


def count_channel_transitions(tables: Tables) -> DataFrame:
    """Count the transitions from each ``origin`` channel to each ``target`` channel.

    A null origin marks the start of a journey. A null target marks the end, with the outcome in ``converts``.
    Consecutive touches are paired by row number, so no task has to hold an entire journey.
    """
    channels = {
        NOTIFICATION: F.lit("notification"),
        SEARCH: F.lit("search"),
        BROWSE: F.concat(F.lit("browse:"), fill_unknown("surface")),
    }
    touches = union_by_name(
        tables[kind.table].select(
            "user_id", day_date(), "occurred_at", channel.alias("channel"), "event_id"
        )
        for kind, channel in channels.items()
    ).dropna()
    numbered = with_row_number(
        touches, _JOURNEY_KEY, ["occurred_at", "channel", "event_id"], "place"
    )

    plays = tables[ENGAGEMENT.table].filter(is_play())
    first_plays = plays.groupBy("user_id", day_date()).agg(
        F.min("occurred_at").alias("first_play")
    )
    journey_touches = lookup_join(numbered, first_plays, _JOURNEY_KEY).filter(
        "first_play is null or occurred_at <= first_play"
    )
    transition_endpoints = journey_touches.selectExpr(
        *_JOURNEY_KEY,
        "first_play",
        "stack(2, place, channel, null, place - 1, null, channel) as (step, origin, target)",
    )
    return (
        transition_endpoints.groupBy(*_JOURNEY_KEY, "step", "first_play")
        .agg(F.max("origin").alias("origin"), F.max("target").alias("target"))
        .groupBy(
            "origin",
            "target",
            F.expr("target is null and first_play is not null as converts"),
        )
        .agg(F.count("*").alias("steps"))
    )


def compute_removal_effects(transition_counts: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and attribution share from the output of `count_channel_transitions`.

    The removal effect is the share of conversions that would be lost without the channel. The Markov chain
    is solved in driver memory. It has one state per app page, regardless of the number of events.
    """
    outgoing_count = F.sum("steps").over(Window.partitionBy("origin"))
    chain = materialize(
        transition_counts.withColumn("chance", F.col("steps") / outgoing_count)
    )
    effects = _solve_by_inversion(chain)
    touch_counts = (
        chain.groupBy(F.col("origin").alias("channel"))
        .agg(F.sum("steps").alias("touches"))
        .dropna()
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return touch_counts.join(effects, "channel", "left").withColumn(
        "credit_share", F.col("removal_effect") / total_effect
    )


def _solve_by_inversion(chain: DataFrame) -> DataFrame:
    """Compute removal effects from the fundamental matrix of the absorbing Markov chain.

    Removing a channel loses the journeys that reach it and then convert, so one matrix inversion covers all channels.
    """
    transitions = chain.collect()
    if not any(row.converts for row in transitions):
        return create_empty_df(chain.sparkSession, _EFFECT_SCHEMA)
    channels = sorted({row.origin for row in transitions} - {None})
    state_index = {name: index for index, name in enumerate([None, *channels])}
    transition_matrix = np.zeros((len(state_index), len(state_index)))
    direct_conversion_probs = np.zeros(len(state_index))
    for row in transitions:
        if row.target is not None:
            transition_matrix[state_index[row.origin], state_index[row.target]] = (
                row.chance
            )
        elif row.converts:
            direct_conversion_probs[state_index[row.origin]] = row.chance

    fundamental_matrix = np.linalg.inv(np.eye(len(state_index)) - transition_matrix)
    hitting_probs = fundamental_matrix[0] / np.diag(fundamental_matrix)
    conversion_probs = fundamental_matrix @ direct_conversion_probs
    effects = hitting_probs * conversion_probs / conversion_probs[0]
    return create_literal_df(
        chain.sparkSession, list(zip(channels, effects[1:].tolist())), _EFFECT_SCHEMA
    )
