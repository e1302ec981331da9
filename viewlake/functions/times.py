"""UTC date and time helpers, computed from the epoch so they are independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def as_utc(value: datetime | date) -> datetime:
    """Convert to a UTC datetime, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(value: datetime | date) -> Column:
    """Convert a date or datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(value) - EPOCH)))


def units_since_epoch(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the number of complete units since the epoch. ``unit`` must be a whole number of seconds."""
    return F.floor(F.unix_seconds(timestamp) / unit.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(units_since_epoch(timestamp, DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(units_since_epoch(timestamp, HOUR), 24).cast("int")


def utc_time_of_day(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HH:mm:ss``."""
    parts = (
        utc_hour(timestamp),
        F.pmod(units_since_epoch(timestamp, MINUTE), 60),
        F.pmod(F.unix_seconds(timestamp), 60),
    )
    hours, minutes, seconds = (F.lpad(part.cast("string"), 2, "0") for part in parts)
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(units_since_epoch(timestamp, HOUR) * 3600)


def count_minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed: 1 for 10:00:59 to 10:01:00, and 0 for 10:00:00 to 10:00:59."""
    return units_since_epoch(end, MINUTE) - units_since_epoch(start, MINUTE)


def between_micros(column: str, start_micros: int, end_micros: int) -> Column:
    """Build an inclusive range predicate from epoch microseconds that can be pushed down to Parquet scans."""
    return F.col(column).between(
        F.timestamp_micros(F.lit(start_micros)), F.timestamp_micros(F.lit(end_micros))
    )


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}."
            )

    def prior(self) -> DateRange:
        """Return the range of the same length that ends the day before this one starts."""
        end = self.start - DAY
        return DateRange(end - (self.end - self.start), end)

    def covers(
        self, column: str = "occurred_at", margin: timedelta = timedelta()
    ) -> Column:
        """Build a range predicate on the untransformed timestamp column to allow Parquet predicate pushdown."""
        start_inclusive = as_utc(self.start) - margin
        end_exclusive = as_utc(self.end) + DAY + margin
        return (F.col(column) >= timestamp_literal(start_inclusive)) & (
            F.col(column) < timestamp_literal(end_exclusive)
        )

    def select(
        self, events_df: DataFrame, margin: timedelta = timedelta()
    ) -> DataFrame:
        """Filter events using `covers`, with partition pruning if the table is partitioned by date."""
        if "occurred_date" in events_df.columns:
            margin_days = -(-margin // DAY)
            start_date = F.date_sub(F.lit(self.start), margin_days)
            end_date = F.date_add(F.lit(self.end), margin_days)
            events_df = events_df.filter(
                F.col("occurred_date").between(start_date, end_date)
            )
        return events_df.filter(self.covers(margin=margin))
