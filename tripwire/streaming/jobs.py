"""Streaming operators: windowed features, ban alerts, verdicts and ingestion.

Event-time windows are one minute long; the watermark trails the largest
event time seen by ``delay``. A row whose window has already closed is late
and may be dropped; on-time rows always count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.time import minute_of
from tripwire.operators import autoencoder as ae
from tripwire.operators.features import busiest_first
from tripwire.operators.rules import BAN_THRESHOLD
from tripwire.sources import messages as msg
from tripwire.sources.models import Autoencoder

WINDOW = timedelta(minutes=1)
DELAY_TIME = timedelta(minutes=2)
DELAY = f"{DELAY_TIME.seconds} seconds"


def _windowed(stream: DataFrame, delay: str, ts: str = "event_timestamp") -> DataFrame:
    timed = stream.where(F.col(ts).isNotNull()).withWatermark(ts, delay)
    if "closing" not in stream.columns:
        return timed
    # A condition without the event time would be moved before the watermark, which must see these rows.
    return timed.where(F.when(~F.col("closing"), F.col(ts)) > F.lit("0001-01-01").cast("timestamp"))


def player_totals(events: DataFrame) -> DataFrame:
    """Totals of each player per item, location and one-minute window, from a stream with a watermark.

    State has one small row per player and key, so a hot item or location is spread over all
    partitions and no row grows with its players.
    """
    return events.groupBy(F.window("event_timestamp", "1 minute").alias("window"), "item_id", "location_id", "player_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("price_per_item").alias("price_sum"),
        F.count("price_per_item").alias("price_count"),
    )


def stats_per_minute(totals: DataFrame) -> DataFrame:
    """Behaviour vectors per item, location and window from :func:`player_totals`.

    Meant for ``append`` output: each vector comes once, when its window has closed.
    """
    return totals.groupBy(F.window("window", "1 minute").alias("window"), "item_id", "location_id").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.count("player_id").alias("unique_players"),
        F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
    ).select("item_id", "location_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "transaction_count", "total_quantity", "unique_players", "avg_price")


def event_stats(stream: DataFrame, delay: str = DELAY) -> DataFrame:
    """:func:`stats_per_minute` of an event stream."""
    return stats_per_minute(player_totals(_windowed(stream, delay)))


def ban_alerts(stream: DataFrame, threshold: int = BAN_THRESHOLD, delay: str = DELAY) -> DataFrame:
    """Groups over ``threshold`` actions per player, item and minute, as they pass it.

    Meant for ``update`` output: an alert is raised in the micro-batch where
    the count first exceeds the threshold, before the minute closes, and a
    later count replaces it in the upserted ban table.
    """
    return (
        _windowed(stream, delay)
        .groupBy(F.window("event_timestamp", "1 minute"), "player_id", "item_id")
        .agg(F.count(F.lit(1)).alias("actions_per_minute"))
        .where(F.col("actions_per_minute") > F.lit(threshold))
        .select("player_id", "item_id", F.col("window.start").alias("window_start"), "actions_per_minute")
    )


def player_rate_alerts(stream: DataFrame, threshold: int = BAN_THRESHOLD, delay: str = DELAY) -> DataFrame:
    """Players over ``threshold`` actions in one minute summed over all items.

    The streaming form of the all-items rate rule: a bot that splits an
    impossible rate across items escapes the per-item ban alert but not this
    one. Meant for ``update`` output into an upserted table, like the ban
    alerts. The item set per player-minute is bounded by the item catalogue
    and lives in state only until the watermark closes the minute.
    """
    return (
        _windowed(stream.where(F.col("player_id").isNotNull()), delay)
        .groupBy(F.window("event_timestamp", "1 minute"), "player_id")
        .agg(
            F.count(F.lit(1)).alias("actions_per_minute"),
            F.size(F.collect_set("item_id")).cast("bigint").alias("item_count"),
        )
        .where(F.col("actions_per_minute") > F.lit(threshold))
        .select("player_id", F.col("window.start").alias("window_start"), "actions_per_minute", "item_count")
    )


def player_minute_vectors(stream: DataFrame, delay: str = DELAY) -> DataFrame:
    known = F.col("player_id").isNotNull()
    return (
        _windowed(stream.where(known | F.col("closing") if "closing" in stream.columns else known), delay)
        .groupBy(F.window("event_timestamp", "1 minute"), "player_id")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("quantity").alias("total_quantity"),
            F.coalesce(F.avg("price_per_item"), F.lit(0.0)).alias("avg_price"),
        )
        .select("player_id", F.col("window.start").alias("window_start"), "transaction_count",
                "total_quantity", F.lit(1).alias("unique_players"), "avg_price")
    )


def verdicts(stream: DataFrame, net: Autoencoder, delay: str = DELAY) -> DataFrame:
    """Autoencoder verdict of every player-minute.

    Meant for ``append`` output: each verdict is given once, when its minute has closed.
    """
    scored = ae.score_vectors(player_minute_vectors(stream, delay), net, ["player_id", "window_start"])
    return scored.select("player_id", "window_start", "apm", "volume", "anomaly_score", "verdict")


def valid_events(messages: DataFrame) -> DataFrame:
    """Parsed events of valid messages, with publish time and message id."""
    parsed = msg.parse_messages(messages)
    return parsed.where(F.col("reason").isNull()).select(*msg.EVENT_FIELDS, "publish_time", "message_id")


def message_stats(events: DataFrame, delay: str = DELAY) -> DataFrame:
    """:func:`stats_per_minute` of the valid events of messages, each counted once.

    Repeated events are dropped by ``event_id`` alone with
    ``dropDuplicatesWithinWatermark``, so copies are recognised even if
    their event times differ; an id stays in state until the watermark
    passes its event time by ``delay``, after which a copy would be late for
    its window anyway.
    """
    return stats_per_minute(player_totals(_windowed(events, delay).dropDuplicatesWithinWatermark(["event_id"])))


def player_minutes(stream: DataFrame) -> DataFrame:
    """Totals of every player-minute since the start, which never close, so that rows count however late.

    Meant for ``update`` output, which has each minute that a batch changed. State has
    one row per player-minute. Rows without a time form a minute of their own.
    """
    return stream.where("player_id is not null").groupBy("player_id", minute_of("event_timestamp").alias("minute_window")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("quantity").alias("total_quantity"), F.lit(1).alias("unique_players"),
        F.coalesce(F.avg("price_per_item"), F.lit(0.0)).alias("avg_price"), F.max("event_timestamp").alias("last_seen"))


def current_verdicts(minutes: DataFrame, net: Autoencoder) -> DataFrame:
    """Verdict on each player's busiest minute among ``minutes``."""
    seen = F.max("last_seen").alias("last_seen")
    cols = ("minute_window", "transaction_count", "total_quantity", "unique_players", "avg_price")
    best = minutes.groupBy("player_id").agg(F.min_by(F.struct(*cols), busiest_first()).alias("_best"), seen)
    scored = ae.score_vectors(best.select("player_id", "last_seen", "_best.*"), net, ["player_id", "minute_window", "last_seen"])
    return scored.select("player_id", "minute_window", "apm", "volume", "anomaly_score", "verdict", "last_seen")


def busiest_verdicts(rows: DataFrame) -> DataFrame:
    """The verdict on each player's busiest minute from those of several batches.

    A minute only ever grows. So its latest verdict is the one with most rows, and a minute that
    has not changed since can't overtake the busiest one.
    """
    cols = ("minute_window", "apm", "volume", "anomaly_score", "verdict")
    order = F.struct(-F.col("apm"), F.col("minute_window").isNull(), "minute_window")
    return rows.groupBy("player_id").agg(F.min_by(F.struct(*cols), order).alias("_b"), F.max("last_seen").alias("last_seen")).select(
        "player_id", "_b.*", "last_seen")
