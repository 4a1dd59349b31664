"""Market jobs: item duplication, dumping, one-player markets and the game's activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.operators import market, upkeep
from tripwire.plans import upkeep as upkeep_jobs
from tripwire.plans.features import STATS_PER_MINUTE_SQL
from tripwire.plans.inputs import events


def item_shortfalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who passed on more of an item than they obtained; copies of an event count once."""
    return market.item_shortfalls(upkeep.dedupe_events(events(spark, tables_dir)))


ITEM_SHORTFALLS_SQL = f"""
WITH m AS (
  SELECT player_id, item_id, date_trunc('minute', event_timestamp) AS minute,
         CASE WHEN lower(trim(event_type)) IN ('market_buy', 'loot', 'mine', 'craft') THEN quantity
              WHEN lower(trim(event_type)) IN ('market_sell', 'destroy', 'refine') THEN -quantity END AS moved
  FROM ({upkeep_jobs.DEDUPE_EVENTS_SQL}) WHERE quantity > 0),
k AS (SELECT * FROM m WHERE player_id IS NOT NULL AND item_id IS NOT NULL AND minute IS NOT NULL AND moved IS NOT NULL),
b AS (SELECT DISTINCT player_id, item_id, minute,
             sum(moved) OVER (PARTITION BY player_id, item_id ORDER BY minute) AS balance FROM k),
low AS (SELECT player_id, item_id, min(balance) AS balance, arg_min(minute, (balance, minute)) AS minute
        FROM b GROUP BY 1, 2 HAVING min(balance) < 0)
SELECT player_id, item_id,
       CAST((SELECT coalesce(sum(moved), 0) FROM k WHERE k.player_id = low.player_id AND k.item_id = low.item_id AND moved > 0) AS BIGINT) AS units_in,
       CAST((SELECT -sum(moved) FROM k WHERE k.player_id = low.player_id AND k.item_id = low.item_id AND moved < 0) AS BIGINT) AS units_out,
       CAST(-balance AS BIGINT) AS largest_shortfall, minute AS shortfall_minute
FROM low
"""


def price_dumps(spark: SparkSession, tables_dir: str, max_price: float = 1.0) -> DataFrame:
    """Minutes in which an item worth more changed hands for next to nothing."""
    return market.price_dumps(events(spark, tables_dir), max_price).select(
        "item_id", "location_id", "minute_window", "transaction_count", "total_quantity", "unique_players", "avg_price",
        "usual_price", "value_lost")


PRICE_DUMPS_SQL = f"""
WITH g AS (SELECT * FROM ({STATS_PER_MINUTE_SQL}) WHERE item_id IS NOT NULL AND avg_price IS NOT NULL),
u AS (SELECT item_id, median(avg_price) AS usual_price FROM g GROUP BY 1)
SELECT item_id, location_id, minute_window, transaction_count, total_quantity, unique_players, avg_price, usual_price,
       (usual_price - avg_price) * total_quantity AS value_lost
FROM g JOIN u USING (item_id) WHERE avg_price <= 1 AND usual_price > 1
"""


def market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many players trade an item at a location, and how much of it one player does."""
    return market.market_concentration(events(spark, tables_dir))


MARKET_CONCENTRATION_SQL = """
WITH e AS (SELECT * FROM game_events WHERE player_id IS NOT NULL),
p AS (SELECT item_id, location_id, player_id, count(*) AS n FROM e GROUP BY 1, 2, 3),
t AS (SELECT *, row_number() OVER (PARTITION BY item_id, location_id ORDER BY n DESC, player_id) AS place FROM p),
g AS (SELECT item_id, location_id, count(*) AS actions, count(DISTINCT player_id) AS unique_players,
             count(DISTINCT date_trunc('minute', event_timestamp)) AS active_minutes FROM e GROUP BY 1, 2)
SELECT g.item_id, g.location_id, actions, unique_players, player_id AS top_player_id, n AS top_player_actions,
       n / actions AS top_player_share, active_minutes
FROM g JOIN t ON g.item_id IS NOT DISTINCT FROM t.item_id AND g.location_id IS NOT DISTINCT FROM t.location_id AND place = 1
"""


def game_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game's activity per minute, hour and day."""
    return market.activity_report(events(spark, tables_dir))


_WINDOWS_SQL = """
SELECT '{grain}' AS grain, date_trunc('{grain}', event_timestamp) AS window_start, count(*) AS actions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT player_id) AS active_players,
       count(DISTINCT CASE WHEN date_trunc('{grain}', first) = date_trunc('{grain}', event_timestamp) THEN player_id END) AS new_players,
       avg(price_per_item) AS average_price_per_item
FROM (SELECT *, min(event_timestamp) OVER (PARTITION BY player_id) AS first FROM game_events)
WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""
GAME_HEALTH_REPORT_SQL = " UNION ALL ".join(_WINDOWS_SQL.format(grain=g) for g in ("minute", "hour", "day"))
