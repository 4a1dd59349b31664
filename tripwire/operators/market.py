"""Signs of cheating in the game's markets: duplicated items, dumped items and one-player markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.time import minute_of
from tripwire.operators.features import stats_per_minute
from tripwire.operators.groups import group_medians
from tripwire.session import lineage_cut

#: Rows that one task adds up for the activity report.
TASK_ROWS = 500_000

#: Event types that add to a player's stock of an item, and those that take from it.
GAINS = ("market_buy", "loot", "mine", "craft")
LOSSES = ("market_sell", "destroy", "refine")


def item_shortfalls(events: DataFrame) -> DataFrame:
    """Players who gave away more of an item than ``events`` (one row per event) show them getting.

    Stock starts at zero. The lowest balance is found per day first and then over days, so a
    window never holds more than the minutes of a day or the days of the log.
    """
    kind = F.lower(F.trim("event_type"))
    moved = F.when(kind.isin(*GAINS), F.col("quantity")).when(kind.isin(*LOSSES), -F.col("quantity"))
    keys = ["player_id", "item_id"]
    minutes = (
        events.where("quantity > 0").withColumns({"_moved": moved, "minute": minute_of("event_timestamp")})
        .dropna(subset=[*keys, "_moved", "minute"]).groupBy(*keys, "minute")
        .agg(F.sum("_moved").alias("_moved"), F.sum(F.greatest("_moved", F.lit(0))).alias("_in")))
    day = F.to_date("minute")
    within_day = Window.partitionBy(*keys, "_day").orderBy("minute")
    days = (
        minutes.withColumn("_day", day).withColumn("_balance", F.sum("_moved").over(within_day))
        .groupBy(*keys, "_day").agg(
            F.sum("_moved").alias("_moved"), F.sum("_in").alias("_in"), F.min(F.struct("_balance", "minute")).alias("_low")))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.struct((F.coalesce(F.sum("_moved").over(earlier), F.lit(0)) + F.col("_low._balance")).alias("balance"),
                      F.col("_low.minute").alias("minute"))
    players = days.withColumn("_lowest", lowest).groupBy(*keys).agg(
        F.sum("_in").alias("units_in"), (F.sum("_in") - F.sum("_moved")).alias("units_out"), F.min("_lowest").alias("_lowest"))
    return players.where("_lowest.balance < 0").select(
        *keys, "units_in", "units_out", (-F.col("_lowest.balance")).alias("largest_shortfall"),
        F.col("_lowest.minute").alias("shortfall_minute"))


def price_dumps(events: DataFrame, max_price: float = 1.0) -> DataFrame:
    """Groups of an item, location and minute that traded at ``max_price`` or less, though the item is usually worth more."""
    groups = lineage_cut(stats_per_minute(events).where("item_id is not null and avg_price is not null"))
    usual = group_medians(groups, "avg_price", "item_id", "usual_price").where(F.col("usual_price") > max_price)
    dumped = groups.where(F.col("avg_price") <= max_price).join(usual, "item_id")
    return dumped.withColumn("value_lost", (F.col("usual_price") - F.col("avg_price")) * F.col("total_quantity"))


def market_concentration(events: DataFrame) -> DataFrame:
    """How many players act on an item at a location, and the share of the most active one.

    Actions are counted per player first, so a hot item reaches the last step as one row per player.
    """
    events = events.where("player_id is not null")
    players = events.groupBy("item_id", "location_id", "player_id").agg(F.count("*").alias("n"))
    top = F.min_by(F.struct("player_id", "n"), F.struct(-F.col("n"), "player_id"))
    markets = players.groupBy("item_id", "location_id").agg(
        F.sum("n").alias("actions"), F.count("*").alias("unique_players"), top.alias("_top"))
    minutes = events.groupBy(F.col("item_id").alias("_item"), F.col("location_id").alias("_location")).agg(
        F.count_distinct(minute_of("event_timestamp")).alias("active_minutes"))
    same = markets["item_id"].eqNullSafe(minutes["_item"]) & markets["location_id"].eqNullSafe(minutes["_location"])
    return markets.join(minutes, same).select(
        "item_id", "location_id", "actions", "unique_players", F.col("_top.player_id").alias("top_player_id"),
        F.col("_top.n").alias("top_player_actions"), (F.col("_top.n") / F.col("actions")).alias("top_player_share"), "active_minutes")


def activity_report(events: DataFrame, grains: tuple[str, ...] = ("minute", "hour", "day")) -> DataFrame:
    """Actions, volume, prices, active players and newcomers per window of each time grain.

    Events are added up per player and minute once; all grains are built from that. Players are
    dealt to more tasks as the log grows, so that none has to hold more of them.
    """
    timed = events.where("event_timestamp is not null")
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, events.count() // TASK_ROWS)

    def by_window(df: DataFrame, time: str) -> DataFrame:
        windows = [F.struct(F.lit(g).alias("grain"), F.date_trunc(g, F.col(time)).alias("window_start")) for g in grains]
        return df.withColumn("_w", F.explode(F.array(*windows))).select("*", "_w.*").drop("_w")

    sums = ["actions", "total_quantity", "_prices", "_priced"]
    minutes = timed.withColumn("_minute", minute_of("event_timestamp")).repartition(tasks, "player_id", "_minute").groupBy("player_id", "_minute").agg(
        F.count("*").alias("actions"), F.sum("quantity").alias("total_quantity"),
        F.sum("price_per_item").alias("_prices"), F.count("price_per_item").alias("_priced"))
    keys = ["grain", "window_start"]
    players = by_window(minutes, "_minute").repartition(len(grains) * tasks, *keys, "player_id").groupBy(*keys, "player_id").agg(*(F.sum(c).alias(c) for c in sums))
    windows = players.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums), F.count("player_id").alias("active_players"))
    firsts = timed.where("player_id is not null").groupBy("player_id").agg(F.min("event_timestamp").alias("_first"))
    newcomers = by_window(firsts, "_first").groupBy(*keys).agg(F.count("*").alias("new_players"))
    return windows.join(newcomers, keys, "left").select(
        *keys, "actions", "total_quantity", "active_players", F.coalesce("new_players", F.lit(0)).alias("new_players"),
        F.try_divide("_prices", "_priced").alias("average_price_per_item"))
