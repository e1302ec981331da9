"""KPI products computed from a single snapshot of the typed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from viewlake.events import BROWSE, COMMERCE, ENGAGEMENT, NOTIFICATION, SESSION, TILE
from viewlake.functions.times import DateRange
from viewlake.plans.kpis import audience, discovery, friction, notifications
from viewlake.plans.silver.attribution import attributed_engagement
from viewlake.session import materialize
from viewlake.sources.dataset import Tables


class Kpis:
    """Builds each KPI product from its input tables.

    ``period`` filters the input scans for the hourly funnel, micro intent, friction-adjusted conversion
    and time to value. The other products always cover all dates.
    """

    def __init__(
        self,
        tables: Tables,
        period: DateRange | None = None,
        stored_pairs: DataFrame | None = None,
    ):
        self.tables = tables
        self.period = period
        self._stored_pairs = stored_pairs

    def sharing_pairs(self) -> Kpis:
        """Return a copy with the tile-surface join materialized for all dates, for jobs that build several KPIs."""
        return Kpis(self.tables, self.period, materialize(self.over(None)._paired))

    def over(self, period: DateRange | None) -> Kpis:
        return (
            self
            if period == self.period
            else Kpis(self.tables, period, self._stored_pairs)
        )

    @cached_property
    def _paired(self) -> DataFrame:
        if self._stored_pairs is not None:
            return (
                self.period.select(self._stored_pairs)
                if self.period
                else self._stored_pairs
            )
        return discovery.tiles_with_surface(
            self.tables[TILE.table], self.tables[BROWSE.table], self.period
        )

    def discovery_funnel(self) -> DataFrame:
        return discovery.discovery_funnel(self._paired)

    def daily_cells(self) -> DataFrame:
        """Return the daily aggregate shared by micro intent and slot quality."""
        return discovery.daily_cells(self._paired)

    def micro_intent(self) -> DataFrame:
        return discovery.micro_intent(self.daily_cells())

    def slot_quality(self) -> DataFrame:
        return discovery.slot_quality(self.over(None).daily_cells())

    def exposure_decay(self) -> DataFrame:
        return discovery.exposure_decay(self.tables[TILE.table])

    def friction_heatmap(self) -> DataFrame:
        return friction.friction_heatmap(self.tables[SESSION.table])

    def friction_adjusted_cvr(self) -> DataFrame:
        tiles, browses, sessions = (
            self.tables[kind.table] for kind in (TILE, BROWSE, SESSION)
        )
        tile_pairs = None if self._stored_pairs is None else self._paired
        return friction.friction_adjusted_cvr(
            tiles, browses, sessions, self.period, tile_pairs
        )

    def notification_to_play(self) -> DataFrame:
        return notifications.notification_to_play(
            self.tables[NOTIFICATION.table], self.tables[ENGAGEMENT.table]
        )

    def play_source_mix(self) -> DataFrame:
        return audience.play_source_mix(attributed_engagement(self.tables))

    def time_to_value(self) -> DataFrame:
        return audience.time_to_value(self.tables, self.period)

    def renewal_cohort(self) -> DataFrame:
        return audience.renewal_cohort(self.tables[COMMERCE.table])
