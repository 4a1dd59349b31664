"""Time grain helpers. All times are UTC instants; the session runs in UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def minute_of(col: str | Column = "event_timestamp", grain: str = "minute") -> Column:
    """Truncate an event time to its grain (a minute by default)."""
    return F.date_trunc(grain, F.col(col) if isinstance(col, str) else col)


def as_text(col: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session (UTC) time zone."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, MINUTE_TEXT_FORMAT)


def utc(text: str | datetime) -> datetime:
    """Parse ``YYYY-MM-DD HH:MM[:SS]`` (or take a datetime) as a UTC instant."""
    if isinstance(text, datetime):
        return text if text.tzinfo else text.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def ceil_to_minute(moment: datetime) -> datetime:
    """The first minute boundary at or after ``moment``.

    ``date_trunc('minute', ts) < c`` holds exactly when ``ts < ceil_to_minute(c)``,
    which lets a cutoff on the minute also filter the raw timestamp, and a
    filter on a stored column reaches the Parquet scan.
    """
    floor = moment.replace(second=0, microsecond=0)
    return floor if floor == moment else floor + timedelta(minutes=1)


def ts_literal(moment: datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(utc(moment)).cast("timestamp")


def within_span(events: DataFrame, frame: DataFrame, minute: Column, ts: str = "event_timestamp") -> DataFrame:
    """``events`` cut to the span of the minutes in ``frame`` (one scalar pass).

    Rows whose minute is among ``frame``'s minutes all lie in the span, so a
    later exact match on the minute loses nothing. The span is a plain range
    on the stored timestamp, which reaches the Parquet scan and skips row
    groups and date partitions outside it. Bounds travel as epoch
    microseconds, so the driver's time zone plays no part; NULL times are
    kept only when ``frame`` has a NULL minute.
    """
    lo, hi, nulls = frame.agg(
        F.unix_micros(F.min(minute)), F.unix_micros(F.max(minute)),
        F.max(F.when(minute.isNull(), 1).otherwise(0)),
    ).first()
    cond = F.lit(False)
    if lo is not None:
        cond = (F.col(ts) >= F.timestamp_micros(F.lit(lo))) & (
            F.col(ts) < F.timestamp_micros(F.lit(hi + 60_000_000)))
    if nulls:
        cond = cond | F.col(ts).isNull()
    return events.where(cond)
