"""Keeping the event and feature tables right as rows keep arriving."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.time import minute_of, ts_literal, utc, within_span
from tripwire.operators.features import FEATURE_KEYS, stats_per_minute

EVENT_COLUMNS = ("event_id", "event_timestamp", "player_id", "item_id", "location_id",
                 "event_type", "quantity", "price_per_item", "ingested_at")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the first arrival, ties to the smallest content.

    A ``min_by`` aggregation: copies are combined map-side, so an id that was
    redelivered many times never piles up in one task.
    """
    order = F.struct(*[F.col(c) for c in ("ingested_at",) + EVENT_COLUMNS[1:8]])
    best = events.groupBy("event_id").agg(F.min_by(F.struct(*EVENT_COLUMNS), order).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in EVENT_COLUMNS])


def new_events(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source events whose ``event_id`` the target does not hold yet.

    Adding exactly these makes a merge idempotent: run again, it adds nothing.
    Only target ids inside the source's id range can match, so the target is
    read with that range (one scalar pass over the source). The range reaches
    the Parquet scan, whose row-group statistics skip old files whenever ids
    grow over time; with any other id scheme the result is the same.

    Both sides are shuffled: sending the target's ids to every task would take them through
    the driver, again for each source and more each time.
    """
    lo, hi = source.agg(F.min("event_id"), F.max("event_id")).first()
    in_range = F.col("event_id").between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
    ids = target.select("event_id").where(in_range)
    return source.join(ids.hint("merge"), "event_id", "left_anti")


def _null_safe(left: DataFrame, right: DataFrame, keys) -> F.Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[f"_{k}"])
        cond = term if cond is None else cond & term
    return cond


def touched_span(events: DataFrame, arrived: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """``events`` cut to the minutes spanned by ``arrived``."""
    return within_span(events, arrived, minute_of(ts), ts)


def refreshed_features(stored: DataFrame, events: DataFrame, arrived: DataFrame) -> DataFrame:
    """The feature table after ``arrived`` rows: touched groups recomputed whole.

    Groups touched by the new rows (NULL keys included) are recomputed from
    all their events, which also picks up late rows for old minutes; every
    other stored group stays as it was.

    Only events inside the span of touched minutes can belong to a touched
    group, so the event table is first cut to that span (plus NULL times if
    a NULL minute was touched). The span is a plain range on the stored
    timestamp, which reaches the Parquet scan and skips row groups and date
    partitions outside it, instead of reading the whole history.
    """
    touched = arrived.select(
        F.col("item_id").alias("_item_id"), F.col("location_id").alias("_location_id"),
        minute_of("event_timestamp").alias("_minute_window"),
    ).distinct()
    keyed = touched_span(events, arrived).withColumn("minute_window", minute_of("event_timestamp"))
    affected = keyed.join(touched, _null_safe(keyed, touched, FEATURE_KEYS), "left_semi").drop("minute_window")
    recomputed = stats_per_minute(affected)
    kept = stored.join(touched, _null_safe(stored, touched, FEATURE_KEYS), "left_anti")
    return kept.unionByName(recomputed)


def with_day(df: DataFrame, ts: str) -> DataFrame:
    """Add ``event_date``, the UTC day of ``ts``."""
    return df.withColumn("event_date", F.to_date(ts))


def days_of(events: DataFrame) -> list[date | None]:
    """The different days of ``events``: one value per day of the log, whatever its size."""
    return [r[0] for r in events.select(F.to_date("event_timestamp")).distinct().collect()]


def on_days(df: DataFrame, days: Sequence[date | None]) -> DataFrame:
    """Rows whose ``event_date`` is among ``days``; of a table stored by day, only their files are read."""
    known = F.col("event_date").isin([d for d in days if d is not None])
    return df.where(known | F.col("event_date").isNull() if None in days else known)


def arrived_before(events: DataFrame, cutoff: str | datetime) -> DataFrame:
    return events.where(F.col("ingested_at") < ts_literal(utc(cutoff)))


def arrived_since(events: DataFrame, cutoff: str | datetime) -> DataFrame:
    return events.where(F.col("ingested_at") >= ts_literal(utc(cutoff)))
