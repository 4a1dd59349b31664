"""K-means jobs: centres, profiles, assignments, evaluation and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import minute_of
from tripwire.operators import clustering as cl
from tripwire.operators import features as feat
from tripwire.operators import rules
from tripwire.operators.profiling import minute_predictions
from tripwire.plans.inputs import BEHAVIOUR_MODEL, MINUTE_MODEL, events, kmeans, window_events
from tripwire.session import job_dir
from tripwire.sources import models as model_store
from tripwire.sources.tables import read_table

FEATURE_COLUMNS = [
    "item_id", "location_id", "minute_window", "transaction_count",
    "total_quantity", "unique_players", "avg_price",
]


def _raw(spark, tables_dir, model_name=BEHAVIOUR_MODEL):
    return cl.raw_centroids(
        read_table(spark, tables_dir, "model_centroids"),
        read_table(spark, tables_dir, "model_scalers"),
        model_name,
    )


def centroids(spark: SparkSession, tables_dir: str, model_name: str = BEHAVIOUR_MODEL) -> DataFrame:
    """A stored model's centres in raw units, one row per cluster and feature."""
    return _raw(spark, tables_dir, model_name)


CENTROIDS_SQL = """
SELECT c.centroid_id, c.feature, c.feature_value * s.std + s.mean AS numerical_value
FROM (SELECT DISTINCT centroid_id, feature, feature_value FROM model_centroids
      WHERE model_name = 'behavior_kmeans_v3') c
JOIN (SELECT DISTINCT feature, mean, std FROM model_scalers
      WHERE model_name = 'behavior_kmeans_v3') s USING (feature)
"""

_PIVOT_SQL = f"""
SELECT centroid_id,
  max(CASE WHEN feature = 'transaction_count' THEN numerical_value END) AS tx,
  max(CASE WHEN feature = 'unique_players' THEN numerical_value END) AS up,
  max(CASE WHEN feature = 'total_quantity' THEN numerical_value END) AS tq,
  max(CASE WHEN feature = 'avg_price' THEN numerical_value END) AS ap
FROM ({CENTROIDS_SQL}) GROUP BY centroid_id
"""


def centroid_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behaviour model's centres as one readable profile per cluster."""
    return cl.centroid_profile(_raw(spark, tables_dir))


CENTROID_PROFILE_SQL = f"""
SELECT centroid_id, round(tx, 1) AS avg_transactions_per_min, round(up, 1) AS avg_unique_players,
       round(tq, 0) AS avg_quantity, round(ap, 2) AS avg_price
FROM ({_PIVOT_SQL})
ORDER BY avg_transactions_per_min DESC NULLS LAST, centroid_id
"""


def cluster_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed and distinct players per behaviour cluster."""
    return cl.cluster_stats(_raw(spark, tables_dir))


CLUSTER_STATS_SQL = f"""
SELECT centroid_id, round(tx, 1) AS avg_transactions_per_min, round(up, 1) AS avg_unique_players
FROM ({_PIVOT_SQL})
ORDER BY avg_transactions_per_min DESC NULLS LAST, centroid_id
"""


def bot_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behaviour cluster with the most transactions per distinct player."""
    return cl.bot_cluster(_raw(spark, tables_dir))


BOT_CLUSTER_SQL = f"""
SELECT centroid_id, tx AS transaction_count, up AS unique_players, tx / up AS ratio
FROM ({_PIVOT_SQL})
WHERE up > 0 AND tx IS NOT NULL
ORDER BY ratio DESC, centroid_id
LIMIT 1
"""


def behaviour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.stats_per_minute(events(spark, tables_dir))


def predict_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature vector with its nearest behaviour cluster."""
    model = kmeans(spark, tables_dir, BEHAVIOUR_MODEL)
    return cl.assign(behaviour_features(spark, tables_dir), model).select(*FEATURE_COLUMNS, "centroid_id")


def _assign_sql(features_sql: str, model: str, feats: list[str], keys: list[str], extra: str = "") -> str:
    """Reference SQL: z by the model's scaler (NULL as 0), nearest centre, ties low."""
    z = ",\n       ".join(
        f"coalesce((CAST(f.{c} AS DOUBLE) - (SELECT mean FROM s WHERE feature = '{c}'))"
        f" / (SELECT std FROM s WHERE feature = '{c}'), 0) AS z{i}"
        for i, c in enumerate(feats)
    )
    pivot = ",\n       ".join(
        f"coalesce(max(CASE WHEN feature = '{c}' THEN feature_value END), 0) AS c{i}"
        for i, c in enumerate(feats)
    )
    d2 = " + ".join(f"(z{i} - c{i}) * (z{i} - c{i})" for i in range(len(feats)))
    return f"""
WITH f AS ({features_sql}),
s AS (SELECT DISTINCT feature, mean, std FROM model_scalers WHERE model_name = '{model}'),
c AS (SELECT centroid_id, {pivot}
      FROM (SELECT DISTINCT centroid_id, feature, feature_value FROM model_centroids
            WHERE model_name = '{model}') GROUP BY centroid_id),
z AS (SELECT f.*, {z} FROM f),
d AS (SELECT z.*, c.centroid_id AS cid, {d2} AS d2 FROM z, c),
a AS (SELECT {', '.join(keys)}, first(cid ORDER BY d2, cid) AS centroid_id, min(d2) AS d2
      FROM d GROUP BY ALL)
SELECT f.*, a.centroid_id, a.d2 {extra}
FROM f JOIN a ON {' AND '.join(f'f.{k} IS NOT DISTINCT FROM a.{k}' for k in keys)}
"""


_BEHAVIOUR_FEATURES = ["transaction_count", "total_quantity", "unique_players", "avg_price"]
_BEHAVIOUR_KEYS = ["item_id", "location_id", "minute_window"]
ASSIGNED_BEHAVIOUR_SQL = _assign_sql(
    "SELECT * FROM (" + "SELECT item_id, location_id, date_trunc('minute', event_timestamp) AS minute_window, "
    "count(*) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS total_quantity, "
    "count(DISTINCT player_id) AS unique_players, avg(price_per_item) AS avg_price "
    "FROM game_events GROUP BY 1, 2, 3)",
    BEHAVIOUR_MODEL, _BEHAVIOUR_FEATURES, _BEHAVIOUR_KEYS,
)

PREDICT_BEHAVIOR_CLUSTERS_SQL = f"""
SELECT item_id, location_id, minute_window, transaction_count, total_quantity, unique_players,
       avg_price, centroid_id
FROM ({ASSIGNED_BEHAVIOUR_SQL})
"""

MINUTE_FEATURES_SQL = """
SELECT date_trunc('minute', event_timestamp) AS event_minute,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT player_id) AS unique_players
FROM game_events_1000mins GROUP BY 1
"""
ASSIGNED_MINUTES_SQL = _assign_sql(
    MINUTE_FEATURES_SQL, MINUTE_MODEL, ["total_quantity", "unique_players"], ["event_minute"])

PREDICT_MINUTE_CLUSTERS_SQL = f"""
SELECT event_minute, total_quantity, unique_players, centroid_id FROM ({ASSIGNED_MINUTES_SQL})
"""


def predict_minute_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole-game minute with its nearest cluster of the minute model."""
    return minute_predictions(window_events(spark, tables_dir), kmeans(spark, tables_dir, MINUTE_MODEL))


def _evaluation(spark, features, model) -> DataFrame:
    db, msd = cl.evaluate(features, model)
    return spark.createDataFrame([(db, msd)], "davies_bouldin_index double, mean_squared_distance double")


def evaluate_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Davies-Bouldin index and mean squared distance of the behaviour model."""
    return _evaluation(spark, behaviour_features(spark, tables_dir), kmeans(spark, tables_dir, BEHAVIOUR_MODEL))


def evaluate_minute_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Davies-Bouldin index and mean squared distance of the minute model."""
    from tripwire.operators.features import minute_rollup
    minutes = minute_rollup(window_events(spark, tables_dir), key="event_minute", with_price=False)
    return _evaluation(spark, minutes, kmeans(spark, tables_dir, MINUTE_MODEL))


def detect_anomalies(spark: SparkSession, tables_dir: str, contamination: float = 0.05) -> DataFrame:
    """Every feature vector with its normalised distance and anomaly flag."""
    model = kmeans(spark, tables_dir, BEHAVIOUR_MODEL)
    detected = cl.detect_anomalies(behaviour_features(spark, tables_dir), model, contamination)
    return detected.select(*FEATURE_COLUMNS, "centroid_id", "normalized_distance", "is_anomaly")


def _detect_sql(assigned_sql: str, cols: str) -> str:
    return f"""
WITH a AS (SELECT *, sqrt(d2) AS d FROM ({assigned_sql})),
r AS (SELECT centroid_id, sqrt(avg(d2)) AS r FROM a GROUP BY centroid_id),
n AS (SELECT a.*, CASE WHEN r.r = 0 THEN a.d ELSE a.d / r.r END AS normalized_distance
      FROM a JOIN r USING (centroid_id)),
cut AS (SELECT quantile_cont(normalized_distance, 0.95) AS cut FROM n)
SELECT {cols}, centroid_id, normalized_distance, normalized_distance > cut AS is_anomaly
FROM n, cut
"""


DETECT_ANOMALIES_SQL = _detect_sql(ASSIGNED_BEHAVIOUR_SQL, ", ".join(FEATURE_COLUMNS))


def top_anomalies(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty feature vectors farthest from their behaviour cluster."""
    model = kmeans(spark, tables_dir, BEHAVIOUR_MODEL)
    detected = cl.detect_anomalies(behaviour_features(spark, tables_dir), model)
    return cl.top_anomalies(detected, n).select(*FEATURE_COLUMNS, "centroid_id", "normalized_distance", "is_anomaly")


TOP_ANOMALIES_SQL = f"""
SELECT * FROM ({DETECT_ANOMALIES_SQL})
ORDER BY normalized_distance DESC, item_id NULLS LAST, location_id NULLS LAST, minute_window NULLS LAST
LIMIT 20
"""


def detect_minute_anomalies(spark: SparkSession, tables_dir: str, contamination: float = 0.05) -> DataFrame:
    """Every whole-game minute with its normalised distance and anomaly flag."""
    from tripwire.operators.features import minute_rollup
    model = kmeans(spark, tables_dir, MINUTE_MODEL)
    minutes = minute_rollup(window_events(spark, tables_dir), key="event_minute", with_price=False)
    detected = cl.detect_anomalies(minutes, model, contamination)
    return detected.select("event_minute", "total_quantity", "unique_players", "centroid_id",
                           "normalized_distance", "is_anomaly")


DETECT_MINUTE_ANOMALIES_SQL = _detect_sql(ASSIGNED_MINUTES_SQL, "event_minute, total_quantity, unique_players")


def anomaly_events(spark: SparkSession, tables_dir: str, contamination: float = 0.05) -> DataFrame:
    """Raw events of every flagged feature group, with the group's distance.

    The flagged groups join back to the events on (item, location, minute),
    NULL matching NULL, so events with a NULL key reach their own group.
    """
    ev = events(spark, tables_dir)
    model = kmeans(spark, tables_dir, BEHAVIOUR_MODEL)
    flagged = (
        cl.detect_anomalies(feat.stats_per_minute(ev), model, contamination)
        .where("is_anomaly")
        .select(F.col("item_id").alias("_i"), F.col("location_id").alias("_l"),
                F.col("minute_window").alias("_m"), "normalized_distance")
    )
    keyed = ev.withColumn("_minute", minute_of("event_timestamp"))
    cond = (
        keyed["item_id"].eqNullSafe(flagged["_i"])
        & keyed["location_id"].eqNullSafe(flagged["_l"])
        & keyed["_minute"].eqNullSafe(flagged["_m"])
    )
    return keyed.join(flagged, cond).select(*ev.columns, "normalized_distance")


ANOMALY_EVENTS_SQL = f"""
WITH flagged AS (SELECT * FROM ({DETECT_ANOMALIES_SQL}) WHERE is_anomaly)
SELECT e.*, f.normalized_distance
FROM game_events e JOIN flagged f
  ON e.item_id IS NOT DISTINCT FROM f.item_id
 AND e.location_id IS NOT DISTINCT FROM f.location_id
 AND date_trunc('minute', e.event_timestamp) IS NOT DISTINCT FROM f.minute_window
"""


def compare_to_normal(spark: SparkSession, tables_dir: str, threshold: int = rules.BAN_THRESHOLD) -> DataFrame:
    """Each banned group's action rate beside the normal cluster's rate."""
    ev = events(spark, tables_dir)
    model = kmeans(spark, tables_dir, BEHAVIOUR_MODEL)
    suspects = rules.actions_per_minute(ev).where(F.col("actions_per_minute") > threshold)
    return cl.compare_to_normal(suspects, feat.stats_per_minute(ev), model, _raw(spark, tables_dir))


COMPARE_TO_NORMAL_SQL = f"""
WITH sizes AS (SELECT centroid_id, count(*) AS n FROM ({ASSIGNED_BEHAVIOUR_SQL}) GROUP BY centroid_id),
normal AS (SELECT centroid_id FROM sizes ORDER BY n DESC, centroid_id LIMIT 1),
apm AS (SELECT n.centroid_id, c.numerical_value AS normal_apm
        FROM normal n LEFT JOIN ({CENTROIDS_SQL}) c
          ON c.centroid_id = n.centroid_id AND c.feature = 'transaction_count'),
bans AS (SELECT player_id, item_id, date_trunc('minute', event_timestamp) AS minute_window,
                count(*) AS actions_per_minute
         FROM game_events GROUP BY 1, 2, 3 HAVING count(*) > 2000)
SELECT b.*, apm.centroid_id AS normal_centroid_id, apm.normal_apm,
       CASE WHEN apm.normal_apm <> 0 THEN b.actions_per_minute / apm.normal_apm END AS apm_ratio
FROM bans b LEFT JOIN apm ON true
"""


# ---------------------------------------------------------------- training

BEHAVIOUR_FEATURES = tuple(_BEHAVIOUR_FEATURES)


def kmeans_behavior(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Train the behaviour k-means, store it with its scaler, return its centres."""
    model = cl.train_kmeans(behaviour_features(spark, tables_dir), BEHAVIOUR_FEATURES, k, seed, name="behavior_kmeans")
    path = job_dir(spark, "models", model.name)
    model_store.save_kmeans(spark, model, path)
    return cl.model_table(spark, model_store.read_kmeans(spark, path))


def kmeans_minutes(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Train the minute k-means on total quantity and distinct players, store it."""
    from tripwire.operators.features import minute_rollup
    minutes = minute_rollup(window_events(spark, tables_dir), key="event_minute", with_price=False)
    model = cl.train_kmeans(minutes, ("total_quantity", "unique_players"), k, seed, name="minute_kmeans")
    path = job_dir(spark, "models", model.name)
    model_store.save_kmeans(spark, model, path)
    return cl.model_table(spark, model_store.read_kmeans(spark, path))


def model_roundtrip(spark: SparkSession, tables_dir: str, model_name: str = BEHAVIOUR_MODEL) -> DataFrame:
    """Store a model's centres and scaler under its name, then load them back."""
    path = job_dir(spark, "models", model_name)
    model_store.save_model_tables(
        read_table(spark, tables_dir, "model_centroids"),
        read_table(spark, tables_dir, "model_scalers"),
        model_name, path,
    )
    cents, scal = model_store.read_model_tables(spark, path)
    return cents.join(scal.select("feature", "mean", "std"), "feature").select(
        "centroid_id", "feature", "feature_value", "mean", "std")


MODEL_ROUNDTRIP_SQL = """
SELECT c.centroid_id, c.feature, c.feature_value, s.mean, s.std
FROM (SELECT DISTINCT centroid_id, feature, feature_value FROM model_centroids
      WHERE model_name = 'behavior_kmeans_v3') c
JOIN (SELECT DISTINCT feature, mean, std FROM model_scalers
      WHERE model_name = 'behavior_kmeans_v3') s USING (feature)
"""
