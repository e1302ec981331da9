"""Attribute engagement events to their play source.

An event's ``play_source`` is set by the first matching rule:

``home_row``      reported by the client: ``extra`` has the top-level source ``tile_click``
``search``        the user clicked this title in a search within the last minute
``notification``  the user clicked a notification sent within the last six hours
``browse_row``    the user clicked any tile within the last minute
``unknown``       none of the above
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.events import ENGAGEMENT, NOTIFICATION, SEARCH, TILE, UNKNOWN, EventKind
from viewlake.functions.json_text import is_json, extract_text_field
from viewlake.functions.times import HOUR, MINUTE, units_since_epoch
from viewlake.operators.intervals import TimeWindow, flag_events_in_window
from viewlake.sources.dataset import Tables


@dataclass(frozen=True)
class EvidenceRule:
    """Attributes an engagement to a source if the same user has a qualifying event within the lookback window."""

    source: str
    kind: EventKind
    condition: str
    look_back: timedelta
    # Column that must match the engagement's content_id. If None, any title matches.
    title: str | None = None

    @property
    def flag(self) -> str:
        return f"by_{self.source}"

    @property
    def keys(self) -> list[str]:
        return ["user_id", "content_id"] if self.title else ["user_id"]

    def select(self, tables: Tables) -> DataFrame:
        """Return the qualifying events in the four-column schema shared by all rules."""
        content_id_expr = f"{self.title or 'cast(null as string)'} as content_id"
        return (
            tables[self.kind.table]
            .filter(self.condition)
            .selectExpr("user_id", content_id_expr, "occurred_at", "received_at")
        )


EVIDENCE_RULES = (
    EvidenceRule(
        "search",
        SEARCH,
        "clicked_content_id is not null",
        MINUTE,
        title="clicked_content_id",
    ),
    EvidenceRule("notification", NOTIFICATION, "cta_clicked", 6 * HOUR),
    EvidenceRule("browse_row", TILE, "clicked", MINUTE),
)
EVIDENCE_KINDS = tuple(rule.kind for rule in EVIDENCE_RULES)
MAX_LOOKBACK = max(rule.look_back for rule in EVIDENCE_RULES)

# Maps each flag column to its play source, in order of precedence.
FLAG_TO_SOURCE = {
    "by_tile_click": "home_row",
    **{rule.flag: rule.source for rule in EVIDENCE_RULES},
}

EvidenceRows = dict[EvidenceRule, DataFrame]


def gather_evidence(tables: Tables) -> EvidenceRows:
    return {rule: rule.select(tables) for rule in EVIDENCE_RULES}


def is_tile_click() -> Column:
    extra = F.col("extra")
    return extract_text_field(extra, "source").eqNullSafe("tile_click") & is_json(extra)


def is_source_missing() -> Column:
    return F.col("play_source").isNull() | (F.col("play_source") == UNKNOWN)


def source_from_flags() -> Column:
    """Return the highest-precedence source flagged by `with_evidence_flags`, or `UNKNOWN` if there is none."""
    return F.coalesce(
        *(F.when(F.col(flag), source) for flag, source in FLAG_TO_SOURCE.items()),
        F.lit(UNKNOWN),
    )


def with_evidence_flags(
    engagements_df: DataFrame,
    evidence_by_rule: EvidenceRows,
    merge_interval: timedelta | None = None,
) -> DataFrame:
    """Add one non-null flag column per kind of evidence, without join fan-out.

    With ``merge_interval``, evidence counts only if a merge running at that interval would have
    loaded it no later than the engagement itself.
    """
    if "by_tile_click" not in engagements_df.columns:
        engagements_df = engagements_df.withColumn("by_tile_click", is_tile_click())
    merge_run_cols = (
        {"_merge_run": units_since_epoch("received_at", merge_interval)}
        if merge_interval
        else {}
    )
    flagged_df = engagements_df.withColumns(merge_run_cols)
    for rule, evidence_df in evidence_by_rule.items():
        window = TimeWindow(before=rule.look_back)
        as_of_col = "_merge_run" if merge_run_cols else None
        flagged_df = flag_events_in_window(
            flagged_df,
            evidence_df.withColumns(merge_run_cols),
            rule.keys,
            window,
            rule.flag,
            as_of_col,
        )
    return flagged_df.drop("_merge_run")


def attribute_play_source(
    engagements_df: DataFrame,
    evidence_by_rule: EvidenceRows,
    merge_interval: timedelta | None = None,
) -> DataFrame:
    """Set ``play_source``. Intended for reports, which need only a few of the other columns."""
    flagged_df = with_evidence_flags(engagements_df, evidence_by_rule, merge_interval)
    return flagged_df.withColumn("play_source", source_from_flags()).drop(
        *FLAG_TO_SOURCE
    )


def attribute_full_rows(
    engagements_df: DataFrame,
    evidence_by_rule: EvidenceRows,
    merge_interval: timedelta | None = None,
    only_changed: bool = False,
) -> DataFrame:
    """Apply `attribute_play_source` to rows that will be persisted. Expects one row per ``event_id``.

    Only a few narrow columns pass through the evidence joins; the rest, including the large ``extra``, are
    joined back once. Broadcast joins are avoided because the evidence and sources grow with traffic, and
    every merge and refresh would collect them on the driver.
    """
    evidence_by_rule = {rule: df.hint("merge") for rule, df in evidence_by_rule.items()}
    by_tile_click = is_tile_click().alias("by_tile_click")
    narrow_df = engagements_df.select(
        "event_id", "user_id", "content_id", "occurred_at", "received_at", by_tile_click
    )
    sources_df = attribute_play_source(
        narrow_df, evidence_by_rule, merge_interval
    ).selectExpr("event_id", "play_source as found_source")
    joined_df = engagements_df.join(sources_df.hint("merge"), "event_id")
    if only_changed:
        joined_df = joined_df.filter("not play_source <=> found_source")
    return joined_df.withColumn("play_source", F.col("found_source")).drop(
        "found_source"
    )


def attributed_engagement(tables: Tables) -> DataFrame:
    """Return the engagement table, computing ``play_source`` if the column is missing."""
    engagements_df = tables[ENGAGEMENT.table]
    return (
        engagements_df
        if "play_source" in engagements_df.columns
        else attribute_play_source(engagements_df, gather_evidence(tables))
    )
