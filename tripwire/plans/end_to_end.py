"""The three approaches end to end, each as one job over a table folder, and the reports after training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import minute_of
from tripwire.operators import autoencoder as ae
from tripwire.operators import clustering as cl
from tripwire.operators import features as feat
from tripwire.operators import profiling as prof
from tripwire.operators import rules
from tripwire.plans.inputs import AS_OF, events, window_events
from tripwire.session import job_dir, lineage_cut
from tripwire.sources import models as model_store
from tripwire.sources import sinks


def behavior_training_report(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Train and store the behaviour model; return a readable profile of each cluster, fastest first.

    ``feature_rows`` and ``anomaly_rows`` count the behaviour vectors of each cluster and those far from its centre.
    """
    features = lineage_cut(feat.stats_per_minute(events(spark, tables_dir)))
    model = cl.train_kmeans(features, feat.FEATURES, k, seed, name="behavior_kmeans")
    model_store.save_kmeans(spark, model, job_dir(spark, "models", model.name))
    return cluster_report(cl.detect_anomalies(features, model), model)


def cluster_report(detected: DataFrame, model: model_store.KMeansModel) -> DataFrame:
    """The centres of ``model`` in raw units, plain and rounded, with the rows and anomalies of ``detected`` in each cluster."""
    centres = [(cid, list(model.raw_center(cid))) for cid in sorted(model.centers)]
    centre = {f: F.col("centre")[i] for i, f in enumerate(model.features)}
    sizes = detected.groupBy(F.col("centroid_id").cast("int").alias("centroid_id")).agg(
        F.count("*").alias("feature_rows"), F.count_if("is_anomaly").alias("anomaly_rows"))
    return detected.sparkSession.createDataFrame(centres, "centroid_id int, centre array<double>").join(sizes, "centroid_id").select(
        "centroid_id", F.round(centre["transaction_count"], 1).alias("avg_transactions_per_min"),
        F.round(centre["unique_players"], 1).alias("avg_unique_players"), F.round(centre["total_quantity"], 0).alias("avg_quantity"),
        F.round(centre["avg_price"], 2).alias("avg_price"), "centre", "feature_rows", "anomaly_rows",
    ).orderBy(F.desc(centre["transaction_count"]), "centroid_id")


def batch_behavior_detection(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Features, k-means training, cluster report, anomaly scores and the ban list.

    Stores the feature table, the model, its cluster report, the scored features and the ban table.
    Returns the twenty top anomalies with the profile of their cluster; ``banned_players``
    counts the players on the ban list for the anomaly's item and minute.
    """
    ev = events(spark, tables_dir)
    store = lambda df, name: sinks.replace_table(df, job_dir(spark, "batch", name))
    features = store(feat.stats_per_minute(ev), "features")
    model = cl.train_kmeans(features, feat.FEATURES, k, seed, name="behavior_kmeans")
    model_store.save_kmeans(spark, model, job_dir(spark, "batch", "model"))
    scored = store(cl.detect_anomalies(features, model), "anomalies")
    report = store(cluster_report(scored, model), "clusters")
    bans = store(rules.ban_list(ev), "ban_list").groupBy(F.col("item_id").alias("_item"), F.col("minute_window").alias("_minute")).agg(
        F.count_distinct("player_id").alias("banned_players"))
    top = cl.top_anomalies(scored, 20)
    same = top["item_id"].eqNullSafe(bans["_item"]) & top["minute_window"].eqNullSafe(bans["_minute"])
    profile = report.select("centroid_id", *(F.col(c).alias(f"cluster_{c}") for c in (
        "avg_transactions_per_min", "avg_unique_players", "avg_quantity", "avg_price", "feature_rows")))
    return (top.join(bans, same, "left").drop("_item", "_minute").na.fill(0, ["banned_players"])
            .join(profile, "centroid_id").orderBy(F.desc("normalized_distance")))


def realtime_verdict_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, epochs: int = 20) -> DataFrame:
    """History, scaler, autoencoder training, threshold, then every player's verdict.

    The verdicts use the trained network with its own scaler and its 99th
    percentile threshold, as a retrained live model would.
    """
    ev = events(spark, tables_dir)
    history = feat.history_features(ev, as_of)
    trained = ae.train_autoencoder(history, epochs=epochs, name="autoencoder")
    path = job_dir(spark, "realtime", "model")
    model_store.save_autoencoder(spark, trained.net, trained.scaler, trained.threshold, path)
    net, scaler, threshold = model_store.read_autoencoder(spark, path)
    peaks = feat.peak_minute_per_player(feat.player_minute_vectors(ev))
    cut = threshold if threshold is not None else ae.VERDICT_THRESHOLD
    return ae.score_vectors(peaks, net, ["player_id", "minute_window"], baseline=scaler, threshold=cut)


def train_minute_clusters(spark: SparkSession, ev: DataFrame, k: int, seed: int) -> tuple[model_store.KMeansModel, DataFrame, DataFrame]:
    """Train and store the minute model; return it, its evaluation (one row), and each minute's cluster as stored."""
    minutes = lineage_cut(feat.minute_rollup(ev, key="event_minute", with_price=False))
    model = cl.train_kmeans(minutes, ("total_quantity", "unique_players"), k, seed, name="minute_kmeans")
    model_store.save_kmeans(spark, model, job_dir(spark, "models", model.name))
    evaluation = spark.createDataFrame([cl.evaluate(minutes, model)], "davies_bouldin_index double, mean_squared_distance double")
    predictions = cl.assign(minutes, model).select("event_minute", "total_quantity", "unique_players", "centroid_id")
    stored = sinks.save_as_table(spark, predictions, "analysis", "minute_predictions_trained", job_dir(spark, "warehouse", "analysis.db"))
    return model, evaluation, stored


def high_volume_cluster(model: model_store.KMeansModel) -> int | None:
    """The cluster with the largest mean quantity, ties to the lowest id."""
    return max(sorted(model.centers), key=lambda cid: model.raw_center(cid)[0], default=None)


def minute_cluster_investigation(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Roll up, train the minute model, evaluate, store predictions, drill down.

    Returns the top player-item pairs of the high-volume cluster, with how well the minutes are clustered.
    """
    ev = window_events(spark, tables_dir)
    model, evaluation, stored = train_minute_clusters(spark, ev, k, seed)
    hot = high_volume_cluster(model)
    totals = prof.player_item_totals(prof.cluster_events(ev, prof.cluster_members(stored, hot), bounded=True))
    top = prof.top_player_items(totals, 5).withColumn("centroid_id", F.lit(hot).cast("bigint"))
    return top.join(F.broadcast(evaluation))


def minute_investigation_report(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster the game's minutes, judge the clustering, and name the player behind each cluster's volume."""
    ev = window_events(spark, tables_dir)
    model, evaluation, stored = train_minute_clusters(spark, ev, k, seed)
    hot = high_volume_cluster(model)
    centres = spark.createDataFrame(
        [(cid, *map(float, model.raw_center(cid)), cid == hot) for cid in sorted(model.centers)],
        "centroid_id int, quantity_centre double, players_centre double, is_high_volume boolean")
    sizes = stored.groupBy("centroid_id").agg(F.count("*").alias("minutes"))
    moved = ev.where("player_id is not null and event_timestamp is not null").groupBy(
        minute_of("event_timestamp").alias("event_minute"), "player_id").agg(F.sum("quantity").alias("_moved"))
    players = moved.join(stored.select("event_minute", "centroid_id"), "event_minute").groupBy("centroid_id", "player_id").agg(
        F.coalesce(F.sum("_moved"), F.lit(0)).alias("_moved"))
    top = players.groupBy("centroid_id").agg(F.min_by(F.struct("player_id", "_moved"), F.struct(-F.col("_moved"), "player_id")).alias("_top"))
    return centres.join(sizes, "centroid_id").join(top, "centroid_id", "left").join(F.broadcast(evaluation)).select(
        "centroid_id", "quantity_centre", "players_centre", "minutes", "is_high_volume", F.col("_top.player_id").alias("top_player_id"),
        F.col("_top._moved").alias("top_player_quantity"), "davies_bouldin_index", "mean_squared_distance")
