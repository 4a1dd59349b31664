"""Case files: what all detectors together say about a player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import rules, suspects
from tripwire.plans.autoencoder import player_verdicts
from tripwire.plans.clusters import bot_cluster, predict_behavior_clusters
from tripwire.plans.inputs import events
from tripwire.session import lineage_cut


def suspect_case_files(spark: SparkSession, tables_dir: str, threshold: int = rules.BAN_THRESHOLD) -> DataFrame:
    """One row per player whom the ban rule, the bot cluster or the autoencoder caught."""
    ev = events(spark, tables_dir)
    bot = bot_cluster(spark, tables_dir).first()
    groups = predict_behavior_clusters(spark, tables_dir).where(F.col("centroid_id") == F.lit(bot and bot.centroid_id))
    bans = rules.actions_per_minute(ev).where(F.col("actions_per_minute") > threshold)
    verdicts = lineage_cut(player_verdicts(spark, tables_dir))
    return suspects.case_files(verdicts, bans, suspects.players_in_groups(ev, groups))
