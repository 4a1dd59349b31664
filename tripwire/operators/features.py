"""Behaviour vectors: raw events aggregated per key and minute.

A vector holds how many events there were, how many units they moved, how many
different players took part and the mean price over the events that have one.
Which of these is unusual depends on the key, so no meaning is attached here.

NULL keys form their own groups and repeated rows count again, so the event
counts add up to the number of input rows. The distinct player count needs a
stage keyed by group and player; all else is pre-aggregated before the shuffle,
which absorbs hot items and locations.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.time import ceil_to_minute, minute_of, ts_literal, utc

FEATURES = ("transaction_count", "total_quantity", "unique_players", "avg_price")
FEATURE_KEYS = ("item_id", "location_id", "minute_window")


def stats_per_minute(events: DataFrame, approx_players: bool = False, grain: str = "minute") -> DataFrame:
    """One behaviour vector per (item_id, location_id, minute_window).

    ``approx_players`` swaps the exact distinct player count for a mergeable
    HLL sketch estimate, which is exact for small counts and never exceeds
    the transaction count; use it when exact counting is too costly.
    """
    if approx_players:
        players = F.least(
            F.hll_sketch_estimate(F.hll_sketch_agg("player_id")),
            F.count(F.lit(1)),
        )
    else:
        players = F.count_distinct("player_id")
    return events.groupBy(
        "item_id", "location_id", minute_of("event_timestamp", grain).alias("minute_window")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").alias("total_quantity"),
        players.alias("unique_players"),
        F.avg("price_per_item").alias("avg_price"),
    )


def minute_rollup(events: DataFrame, key: str = "minute", with_price: bool = True) -> DataFrame:
    """Whole-game totals per minute: quantity moved, distinct players, mean price.

    Distinct players are counted over the raw rows of the minute; they do not
    add up from finer groups, so this is not derived from ``stats_per_minute``.
    """
    aggs = [
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("player_id").alias("unique_players"),
    ]
    if with_price:
        aggs.append(F.avg("price_per_item").alias("average_price_per_item"))
    return events.groupBy(minute_of("event_timestamp").alias(key)).agg(*aggs)


def player_minute_vectors(events: DataFrame) -> DataFrame:
    """Behaviour vector of every player in every minute they act.

    A player-minute has one player by definition; a minute without prices
    has ``avg_price`` 0 so that the vector can be scored directly.
    """
    return (
        events.where(F.col("player_id").isNotNull())
        .groupBy("player_id", minute_of("event_timestamp").alias("minute_window"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("quantity").alias("total_quantity"),
            F.lit(1).alias("unique_players"),
            F.coalesce(F.avg("price_per_item"), F.lit(0.0)).alias("avg_price"),
        )
    )


def busiest_first() -> F.Column:
    """Ordering key that puts the busiest minute first, then the earliest, NULL last."""
    return F.struct(
        (-F.col("transaction_count")).alias("c"),
        F.col("minute_window").isNull().alias("n"),
        F.col("minute_window").alias("m"),
    )


def peak_minute_per_player(vectors: DataFrame) -> DataFrame:
    """Each player's busiest minute (ties to the earliest, a NULL minute last).

    Written as a ``min_by`` aggregation rather than a ranking window, so the
    choice is pre-aggregated map-side and a very active player never has all
    of their minutes gathered in one task.
    """
    cols = ["minute_window", "transaction_count", "total_quantity", "unique_players", "avg_price"]
    best = vectors.groupBy("player_id").agg(
        F.min_by(F.struct(*cols), busiest_first()).alias("_best")
    )
    return best.select("player_id", *[F.col(f"_best.{c}").alias(c) for c in cols])


def player_stats(events: DataFrame, player_id: str) -> DataFrame:
    """One player's busiest-minute vector; no rows for an unknown player.

    The id is compared as a value, never pasted into SQL text, so quotes and
    other characters are plain data. The equality reaches the Parquet scan.
    """
    mine = events.where(F.col("player_id") == F.lit(player_id))
    vectors = player_minute_vectors(mine)
    return vectors.orderBy(
        F.desc("transaction_count"), F.asc_nulls_last("minute_window")
    ).limit(1)


def fill_missing(df: DataFrame, cols=FEATURES, value: float = 0) -> DataFrame:
    """Every NULL in ``cols`` becomes ``value``; types are kept."""
    return df.na.fill(value, subset=list(cols))


def training_cutoff(as_of: str | datetime, lag: timedelta = timedelta(days=1)) -> datetime:
    return utc(as_of) - lag


def history_features(events: DataFrame, as_of: str | datetime, lag: timedelta = timedelta(days=1)) -> DataFrame:
    """Feature rows of minutes strictly before ``as_of - lag``, NULL features zeroed.

    A minute is kept or dropped whole. The cutoff also filters the raw event
    time (rounded up to a minute), which is the form that reaches the scan.
    """
    cutoff = training_cutoff(as_of, lag)
    early = events.where(F.col("event_timestamp") < ts_literal(ceil_to_minute(cutoff)))
    feats = stats_per_minute(early).where(F.col("minute_window") < ts_literal(cutoff))
    return fill_missing(feats)
