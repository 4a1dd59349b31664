"""Investigation jobs over the 1,000-minute table and the minute model.

Roll the events up by minute, assign each minute to a cluster, pick the
high-volume cluster (3 by default) and summarise the raw events of its
minutes: who moved what, how much, and how it is distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.operators import features as feat
from tripwire.operators import profiling as prof
from tripwire.plans.clusters import ASSIGNED_MINUTES_SQL, PREDICT_MINUTE_CLUSTERS_SQL
from tripwire.plans.inputs import MINUTE_MODEL, kmeans, window_events
from tripwire.session import job_dir
from tripwire.sources import sinks

INVESTIGATED_CLUSTER = 3


def _predictions(spark, tables_dir):
    return prof.minute_predictions(window_events(spark, tables_dir), kmeans(spark, tables_dir, MINUTE_MODEL))


def _cluster_events(spark, tables_dir, centroid_id=INVESTIGATED_CLUSTER):
    members = prof.cluster_members(_predictions(spark, tables_dir), centroid_id)
    return prof.cluster_events(window_events(spark, tables_dir), members)


def cluster_members(spark: SparkSession, tables_dir: str, centroid_id: int = INVESTIGATED_CLUSTER) -> DataFrame:
    """The minutes of one minute cluster (3, the high-volume one, by default)."""
    return prof.cluster_members(_predictions(spark, tables_dir), centroid_id)


CLUSTER_MEMBERS_SQL = f"SELECT * FROM ({PREDICT_MINUTE_CLUSTERS_SQL}) WHERE centroid_id = 3"

CLUSTER_EVENTS_SQL = f"""
SELECT e.* FROM game_events_1000mins e
WHERE date_trunc('minute', e.event_timestamp) IN
  (SELECT event_minute FROM ({CLUSTER_MEMBERS_SQL}) WHERE event_minute IS NOT NULL)
"""


def cluster_events(spark: SparkSession, tables_dir: str, centroid_id: int = INVESTIGATED_CLUSTER) -> DataFrame:
    """Every raw event in a minute of the chosen cluster."""
    return _cluster_events(spark, tables_dir, centroid_id)


def cluster_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each player, item and event type among the cluster's events."""
    return prof.value_counts(_cluster_events(spark, tables_dir))


CLUSTER_VALUE_COUNTS_SQL = f"""
WITH e AS ({CLUSTER_EVENTS_SQL}),
u AS (SELECT 'player_id' AS column_name, player_id AS value FROM e
      UNION ALL SELECT 'item_id', CAST(item_id AS VARCHAR) FROM e
      UNION ALL SELECT 'event_type', event_type FROM e)
SELECT column_name, value, count(*) AS frequency FROM u WHERE value IS NOT NULL
GROUP BY 1, 2 ORDER BY column_name, frequency DESC, value
"""


def quantity_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, spread and exact quartiles of quantity in the cluster's events."""
    return prof.describe(_cluster_events(spark, tables_dir), "quantity")


QUANTITY_DESCRIBE_SQL = f"""
SELECT count(quantity) AS count, avg(quantity) AS mean, stddev_samp(quantity) AS std,
       CAST(min(quantity) AS DOUBLE) AS min,
       quantile_cont(quantity, 0.25) AS p25, quantile_cont(quantity, 0.5) AS p50,
       quantile_cont(quantity, 0.75) AS p75, CAST(max(quantity) AS DOUBLE) AS max
FROM ({CLUSTER_EVENTS_SQL})
"""


def approx_quantity_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As quantity_describe with sketch quartiles, for very large clusters."""
    return prof.approx_describe(_cluster_events(spark, tables_dir), "quantity")


def player_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and event count per player and item among the cluster's events."""
    return prof.player_item_totals(_cluster_events(spark, tables_dir))


PLAYER_ITEM_TOTALS_SQL = f"""
SELECT player_id, item_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       count(event_timestamp) AS event_count
FROM ({CLUSTER_EVENTS_SQL})
WHERE player_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY 1, 2
"""


def top_player_items(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The five player-item pairs that moved the most in the cluster's minutes."""
    return prof.top_player_items(prof.player_item_totals(_cluster_events(spark, tables_dir)), n)


TOP_PLAYER_ITEMS_SQL = f"""
SELECT * FROM ({PLAYER_ITEM_TOTALS_SQL}) ORDER BY total_quantity DESC, player_id, item_id LIMIT 5
"""


def cluster_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, exact median, min and max of each measure per minute cluster."""
    return prof.cluster_characteristics(_predictions(spark, tables_dir))


CLUSTER_CHARACTERISTICS_SQL = f"""
SELECT centroid_id,
  avg(total_quantity) AS total_quantity_mean, quantile_cont(total_quantity, 0.5) AS total_quantity_median,
  min(total_quantity) AS total_quantity_min, max(total_quantity) AS total_quantity_max,
  avg(unique_players) AS unique_players_mean, quantile_cont(unique_players, 0.5) AS unique_players_median,
  min(unique_players) AS unique_players_min, max(unique_players) AS unique_players_max
FROM ({PREDICT_MINUTE_CLUSTERS_SQL}) GROUP BY centroid_id
"""


def cluster_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total quantity and mean distinct players per minute cluster."""
    return prof.cluster_means(_predictions(spark, tables_dir))


CLUSTER_MEANS_SQL = f"""
SELECT centroid_id, avg(total_quantity) AS total_quantity_mean, avg(unique_players) AS unique_players_mean
FROM ({PREDICT_MINUTE_CLUSTERS_SQL}) GROUP BY centroid_id
"""


def approx_cluster_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch medians of each measure per minute cluster."""
    return prof.approx_cluster_medians(_predictions(spark, tables_dir))


def quantity_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of per-minute total quantity."""
    minutes = feat.minute_rollup(window_events(spark, tables_dir), with_price=False)
    return prof.histogram(minutes, "total_quantity", bins)


QUANTITY_HISTOGRAM_SQL = """
WITH m AS (SELECT CAST(sum(quantity) AS DOUBLE) AS x FROM game_events_1000mins
           GROUP BY date_trunc('minute', event_timestamp)),
v AS (SELECT x FROM m WHERE x IS NOT NULL),
e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / 50 AS w FROM e WHERE lo IS NOT NULL),
g AS (SELECT floor((x - lo) / w) AS b0, x, lo, w FROM v, w),
b AS (SELECT least(greatest(CASE WHEN x < lo + b0 * w THEN b0 - 1
                                 WHEN x >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END, 0), 49) AS bin FROM g),
c AS (SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n FROM b GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, w.lo + r.bin * w.w AS bin_start, w.lo + (r.bin + 1) * w.w AS bin_end,
       coalesce(c.n, 0) AS count
FROM w, (SELECT range AS bin FROM range(50)) r LEFT JOIN c ON c.bin = r.bin
"""


def density_grid(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """2-D bin counts of total quantity against distinct players, by cluster."""
    return prof.density_grid(_predictions(spark, tables_dir), bins=bins)


def save_minute_predictions(spark: SparkSession, tables_dir: str, namespace: str = "analysis",
                            table: str = "minute_predictions") -> DataFrame:
    """Store the minute assignments as a named table and read it back."""
    location = job_dir(spark, "warehouse", f"{namespace}.db")
    return sinks.save_as_table(spark, _predictions(spark, tables_dir), namespace, table, location)


SAVE_MINUTE_PREDICTIONS_SQL = PREDICT_MINUTE_CLUSTERS_SQL
