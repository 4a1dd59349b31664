"""Autoencoder jobs: scaler, reconstruction, thresholds, verdicts, training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import autoencoder as ae
from tripwire.operators import features as feat
from tripwire.plans.features import busiest_player
from tripwire.plans.inputs import AS_OF, AUTOENCODER_MODEL, autoencoder, events
from tripwire.session import job_dir
from tripwire.sources import models as model_store
from tripwire.sources.models import load_scaler
from tripwire.sources.tables import read_table

KEYS = ["item_id", "location_id", "minute_window"]


def _history(spark, tables_dir, as_of):
    return feat.history_features(events(spark, tables_dir), as_of)


def _stored_scaler(spark, tables_dir):
    return load_scaler(read_table(spark, tables_dir, "model_scalers"), AUTOENCODER_MODEL)


def fit_scaler(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Mean and population std of each feature over the whole training history."""
    return ae.fit_scaler(_history(spark, tables_dir, as_of))


FIT_SCALER_SQL = """
WITH f AS (
  SELECT coalesce(CAST(count(*) AS DOUBLE), 0) AS x0, coalesce(CAST(sum(quantity) AS DOUBLE), 0) AS x1,
         coalesce(CAST(count(DISTINCT player_id) AS DOUBLE), 0) AS x2, coalesce(avg(price_per_item), 0) AS x3
  FROM game_events
  WHERE date_trunc('minute', event_timestamp) < TIMESTAMPTZ '2026-03-15 00:00:00+00'
  GROUP BY item_id, location_id, date_trunc('minute', event_timestamp))
SELECT * FROM (VALUES
  (0, 'transaction_count', (SELECT avg(x0) FROM f), (SELECT CASE WHEN stddev_pop(x0) = 0 THEN 1 ELSE stddev_pop(x0) END FROM f)),
  (1, 'total_quantity', (SELECT avg(x1) FROM f), (SELECT CASE WHEN stddev_pop(x1) = 0 THEN 1 ELSE stddev_pop(x1) END FROM f)),
  (2, 'unique_players', (SELECT avg(x2) FROM f), (SELECT CASE WHEN stddev_pop(x2) = 0 THEN 1 ELSE stddev_pop(x2) END FROM f)),
  (3, 'avg_price', (SELECT avg(x3) FROM f), (SELECT CASE WHEN stddev_pop(x3) = 0 THEN 1 ELSE stddev_pop(x3) END FROM f))
) t(feature_index, feature, mean, std)
"""


def _peaks(spark, tables_dir):
    return feat.peak_minute_per_player(feat.player_minute_vectors(events(spark, tables_dir)))


def baseline_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's busiest-minute vector standardised by the live baseline."""
    return ae.baseline_zscores(_peaks(spark, tables_dir))


BASELINE_ZSCORE_SQL = """
WITH v AS (
  SELECT player_id, date_trunc('minute', event_timestamp) AS m, count(*) AS c,
         CAST(sum(quantity) AS BIGINT) AS q, coalesce(avg(price_per_item), 0) AS p
  FROM game_events WHERE player_id IS NOT NULL GROUP BY 1, 2),
peak AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY c DESC, m ASC NULLS LAST) AS rn FROM v) WHERE rn = 1)
SELECT player_id,
       (c - 27.8) / (10 + 0.000001) AS z_transaction_count,
       (coalesce(q, 0) - 50000) / (20000 + 0.000001) AS z_total_quantity,
       (1 - 1.0) / (1 + 0.000001) AS z_unique_players,
       (p - 100000) / (50000 + 0.000001) AS z_avg_price
FROM peak
"""


def reconstruct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature vector's reconstruction under the stored autoencoder."""
    features = feat.stats_per_minute(events(spark, tables_dir))
    return ae.reconstruct(features, autoencoder(spark, tables_dir), _stored_scaler(spark, tables_dir), KEYS)


def reconstruction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature vector's mean squared reconstruction error."""
    features = feat.stats_per_minute(events(spark, tables_dir))
    return ae.reconstruction_errors(features, autoencoder(spark, tables_dir), _stored_scaler(spark, tables_dir), KEYS)


def _training_errors(spark, tables_dir, as_of):
    return ae.reconstruction_errors(
        _history(spark, tables_dir, as_of), autoencoder(spark, tables_dir),
        _stored_scaler(spark, tables_dir), KEYS)


def error_threshold(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, q: float = 0.99) -> DataFrame:
    """The exact 99th percentile of training-history errors and the row count."""
    return ae.error_threshold(_training_errors(spark, tables_dir, as_of), q)


def approx_error_threshold(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, q: float = 0.99) -> DataFrame:
    """The 99th percentile of training-history errors from a bounded sketch."""
    return ae.approx_error_threshold(_training_errors(spark, tables_dir, as_of), q)


def player_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every player's busiest minute against the live baseline."""
    return ae.score_vectors(_peaks(spark, tables_dir), autoencoder(spark, tables_dir), ["player_id", "minute_window"])


def explain_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed and volume of every player's busiest minute as multiples of normal."""
    verdicts = ae.score_vectors(_peaks(spark, tables_dir), autoencoder(spark, tables_dir), ["player_id"])
    return ae.explain(verdicts)


EXPLAIN_VERDICTS_MULTIPLES_SQL = """
WITH v AS (
  SELECT player_id, date_trunc('minute', event_timestamp) AS m, count(*) AS c,
         CAST(sum(quantity) AS BIGINT) AS q
  FROM game_events WHERE player_id IS NOT NULL GROUP BY 1, 2),
peak AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY c DESC, m ASC NULLS LAST) AS rn FROM v) WHERE rn = 1)
SELECT player_id, c / 27.8 AS apm_multiple, q / 50000 AS volume_multiple FROM peak
"""


def verdict_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of ANOMALY verdicts over every scored player-minute, in time order.

    Every player-minute of the log is scored as the live job scores it, so a
    rising share flags a new exploit wave or a model gone stale.
    """
    vectors = feat.player_minute_vectors(events(spark, tables_dir))
    verdicts = ae.score_vectors(vectors, autoencoder(spark, tables_dir), ["minute_window"])
    return ae.verdict_drift(verdicts).orderBy(F.asc_nulls_last("period_start"))


def check_player(spark: SparkSession, tables_dir: str, player_id: str | None = None) -> DataFrame:
    """The security agent's look-up and verdict for one player (default: busiest)."""
    if player_id is None:
        player_id = busiest_player(spark, tables_dir) or ""
    vector = feat.player_stats(events(spark, tables_dir), player_id)
    return ae.score_vectors(vector, autoencoder(spark, tables_dir), []).select(
        "apm", "volume", "baseline_apm", "baseline_volume", "anomaly_score", "threshold", "verdict")


def train_autoencoder(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, epochs: int = 20) -> DataFrame:
    """Train on the whole history, store weights, scaler and threshold, return them."""
    trained = ae.train_autoencoder(_history(spark, tables_dir, as_of), KEYS, epochs=epochs, name="autoencoder")
    path = job_dir(spark, "models", "autoencoder")
    model_store.save_autoencoder(spark, trained.net, trained.scaler, trained.threshold, path)
    net, scaler, threshold = model_store.read_autoencoder(spark, path)
    return ae.network_table(spark, ae.TrainedAutoencoder(net, scaler, threshold, trained.training_rows))
