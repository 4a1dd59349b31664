"""Inputs shared by the jobs: event tables and the stored models by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.session import use_utc
from tripwire.sources.models import Autoencoder, KMeansModel, load_autoencoder, load_kmeans
from tripwire.sources.tables import read_table

BEHAVIOUR_MODEL = "behavior_kmeans_v3"
MINUTE_MODEL = "minute_kmeans_v1"
AUTOENCODER_MODEL = "autoencoder_v2"
# Reference time of the autoencoder's training history (UTC).
AS_OF = "2026-03-16 00:00:00"


def events(spark: SparkSession, tables_dir: str, name: str = "game_events") -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def window_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate 1,000-minute event table the investigation works on."""
    return events(spark, tables_dir, "game_events_1000mins")


def kmeans(spark: SparkSession, tables_dir: str, model_name: str) -> KMeansModel:
    return load_kmeans(
        read_table(spark, tables_dir, "model_centroids"),
        read_table(spark, tables_dir, "model_scalers"),
        model_name,
    )


def autoencoder(spark: SparkSession, tables_dir: str, model_name: str = AUTOENCODER_MODEL) -> Autoencoder:
    return load_autoencoder(read_table(spark, tables_dir, "autoencoder_weights"), model_name)
