"""One case per suspected player from detectors that work on different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.time import minute_of
from tripwire.operators.autoencoder import ANOMALY
from tripwire.operators.features import FEATURE_KEYS


def players_in_groups(events: DataFrame, groups: DataFrame) -> DataFrame:
    """In how many of ``groups`` (item, location and minute, null keys included) each player has a row.

    Events are reduced to one row per player and group before the join.
    """
    keys = [F.col(k).alias(f"_{k}") for k in FEATURE_KEYS]
    present = events.where("player_id is not null").withColumn("minute_window", minute_of("event_timestamp")).groupBy(
        "player_id", *FEATURE_KEYS).agg(F.count("*").alias("_n"))
    groups = groups.select(*keys)
    same = F.lit(True)
    for k in FEATURE_KEYS:
        same = same & present[k].eqNullSafe(groups[f"_{k}"])
    return present.join(groups, same, "left_semi").groupBy("player_id").agg(F.count("*").alias("bot_groups"))


def case_files(verdicts: DataFrame, bans: DataFrame, in_bot_groups: DataFrame) -> DataFrame:
    """Every player whom at least one detector caught, with how strongly each did.

    ``verdicts`` has one row for every player and should be stored, as it is filtered by its verdict.
    """
    banned = bans.where("player_id is not null").groupBy("player_id").agg(
        F.count("*").alias("banned_groups"), F.max("actions_per_minute").alias("top_apm"))
    cases = verdicts.join(banned, "player_id", "left").join(in_bot_groups, "player_id", "left").na.fill(0, ["banned_groups", "bot_groups"])
    caught = [F.col("banned_groups") > 0, F.col("bot_groups") > 0, F.col("verdict") == ANOMALY]
    return cases.withColumn("detectors", sum((c.cast("int") for c in caught), F.lit(0))).where("detectors > 0").select(
        "player_id", "detectors", "banned_groups", "top_apm", "bot_groups", "anomaly_score", "verdict")
