"""Ban-list jobs: impossible action rates and their JSON form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.operators import rules
from tripwire.plans.inputs import events
from tripwire.session import job_dir
from tripwire.sources import sinks


def ban_list(spark: SparkSession, tables_dir: str, threshold: int = rules.BAN_THRESHOLD) -> DataFrame:
    """Write the ban table (replacing the previous one) and return it worst first."""
    path = job_dir(spark, "tables", "ban_list")
    stored = sinks.replace_table(rules.ban_list(events(spark, tables_dir), threshold), path)
    return stored.orderBy(*rules.worst_first(stored))


BAN_LIST_SQL = """
SELECT player_id, item_id, date_trunc('minute', event_timestamp) AS minute_window,
       count(*) AS actions_per_minute
FROM game_events
GROUP BY 1, 2, 3
HAVING count(*) > 2000
ORDER BY actions_per_minute DESC, player_id, item_id, minute_window
"""


def suspicious_players(spark: SparkSession, tables_dir: str, threshold: int = rules.BAN_THRESHOLD, n: int = 5) -> DataFrame:
    """The five worst ban-list rows with the minute as text."""
    return rules.suspicious_players(events(spark, tables_dir), threshold, n)


SUSPICIOUS_PLAYERS_SQL = """
SELECT player_id, item_id, strftime(minute_window, '%Y-%m-%d %H:%M:%S') AS time_window, actions_per_minute
FROM (""" + BAN_LIST_SQL.replace("ORDER BY actions_per_minute DESC, player_id, item_id, minute_window", "") + """)
ORDER BY actions_per_minute DESC, player_id NULLS LAST, item_id NULLS LAST, minute_window NULLS LAST
LIMIT 5
"""


def ban_list_json(spark: SparkSession, tables_dir: str, threshold: int = rules.BAN_THRESHOLD) -> DataFrame:
    """Write the ban list as JSON lines to a folder and return the lines read back."""
    path = job_dir(spark, "json", "ban_list")
    lines = rules.as_json_lines(rules.ban_list(events(spark, tables_dir), threshold))
    return sinks.replace_text(lines, path)


def player_minute_rates_all_items(spark: SparkSession, tables_dir: str, threshold: int = rules.BAN_THRESHOLD) -> DataFrame:
    """Players above the rate threshold summed over all items of a minute."""
    return rules.player_minute_rates(events(spark, tables_dir), threshold)


PLAYER_MINUTE_RATES_ALL_ITEMS_SQL = """
SELECT player_id, date_trunc('minute', event_timestamp) AS minute_window,
       count(*) AS actions_per_minute, count(DISTINCT item_id) AS item_count
FROM game_events
WHERE player_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 2000
"""


def ban_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and players that every possible ban threshold would catch."""
    return rules.threshold_curve(events(spark, tables_dir))


BAN_THRESHOLD_CURVE_SQL = """
WITH g AS (SELECT player_id, count(*) AS rate FROM game_events
           GROUP BY player_id, item_id, date_trunc('minute', event_timestamp)),
t AS (SELECT rate AS threshold, count(*) AS groups_at FROM g GROUP BY rate)
SELECT threshold, groups_at, (SELECT count(*) FROM g WHERE rate > threshold) AS banned_groups,
       (SELECT count(DISTINCT player_id) FROM g WHERE rate > threshold) AS banned_players
FROM t
"""
