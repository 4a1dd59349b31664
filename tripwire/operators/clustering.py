"""K-means behaviour models: assign, score, evaluate, profile and train.

Distances are Euclidean in standardised space (z-score under the model's
scaler); a NULL feature takes the mean, i.e. z 0. The nearest centre wins,
ties going to the lowest cluster id. Models are small, so assignment is a
projection with the centres as literals: no join and no shuffle.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.vectors import nearest_center, zscores_null_as_zero
from tripwire.operators.quantiles import exact_quantiles
from tripwire.session import lineage_cut
from tripwire.sources.models import KMeansModel, Scaler

MAX_CLUSTERS = 10_000


def assign(features: DataFrame, model: KMeansModel, distance: bool = False) -> DataFrame:
    """Add ``centroid_id`` (and, if asked, ``_d2`` and ``_d``) to every row."""
    z = zscores_null_as_zero(model.features, model.scaler)
    out = features.withColumn("_best", nearest_center(z, model))
    out = out.withColumn("centroid_id", F.col("_best.id"))
    if distance:
        out = out.withColumn("_d2", F.col("_best.d2")).withColumn("_d", F.sqrt(F.col("_best.d2")))
    return out.drop("_best")


def _per_cluster(df: DataFrame, *aggs) -> dict[int, dict]:
    rows = df.groupBy("centroid_id").agg(*aggs).limit(MAX_CLUSTERS + 1).collect()
    if len(rows) > MAX_CLUSTERS:
        raise ValueError("more clusters than a k-means model can hold")
    return {r["centroid_id"]: r.asDict() for r in rows}


def normalized_distances(features: DataFrame, model: KMeansModel) -> DataFrame:
    """Distance to the nearest centre over that cluster's root-mean-square distance.

    The radius of a cluster is measured on the scored rows themselves. A
    radius of 0 leaves the distance as it is (0 stays 0). The scored rows are
    written once below the shared folder, so a later call sees new input.
    """
    scored = lineage_cut(assign(features, model, distance=True))
    radii = {
        cid: math.sqrt(r["ms"]) for cid, r in _per_cluster(scored, F.avg("_d2").alias("ms")).items()
    }
    radius = F.lit(None).cast("double")
    for cid, r in sorted(radii.items()):
        radius = F.when(F.col("centroid_id") == cid, F.lit(r)).otherwise(radius)
    nd = (
        F.when(F.col("_r") == 0, F.col("_d"))
        .otherwise(F.col("_d") / F.col("_r"))
    )
    return scored.withColumn("_r", radius).withColumn("normalized_distance", nd).drop("_r")


def detect_anomalies(features: DataFrame, model: KMeansModel, contamination: float = 0.05) -> DataFrame:
    """Flag rows whose normalised distance lies above its ``1 - contamination`` quantile.

    The cut-off is the exact, linearly interpolated quantile over the scored
    rows (see :func:`exact_quantiles`).
    """
    scored = normalized_distances(features, model)
    cut_row = exact_quantiles(scored, "normalized_distance", [1.0 - contamination], names=["cut"]).first()
    cut = cut_row["cut"] if cut_row else None
    flag = F.col("normalized_distance") > F.lit(cut) if cut is not None else F.lit(False)
    return scored.withColumn("is_anomaly", flag).drop("_d", "_d2")


def top_anomalies(detected: DataFrame, n: int = 20, keys=("item_id", "location_id", "minute_window")) -> DataFrame:
    """The ``n`` rows farthest from their cluster, whether flagged or not."""
    return detected.orderBy(
        F.desc("normalized_distance"), *[F.asc_nulls_last(k) for k in keys]
    ).limit(n)


def evaluate(features: DataFrame, model: KMeansModel) -> tuple[float | None, float | None]:
    """Davies-Bouldin index and mean squared distance of ``features`` under ``model``.

    S_i is the mean member distance of non-empty cluster i; the index is the
    mean over non-empty clusters of ``max_j (S_i + S_j) / |c_i - c_j|``, NULL
    with fewer than two non-empty clusters. Only one aggregation (k rows)
    reaches the driver.
    """
    scored = assign(features, model, distance=True)
    stats = _per_cluster(
        scored,
        F.count(F.lit(1)).alias("n"),
        F.sum("_d").alias("sd"),
        F.sum("_d2").alias("sd2"),
    )
    total = sum(r["n"] for r in stats.values())
    msd = sum(r["sd2"] for r in stats.values()) / total if total else None
    ids = sorted(stats)
    if len(ids) < 2:
        return None, msd
    spread = {i: stats[i]["sd"] / stats[i]["n"] for i in ids}
    worst = []
    for i in ids:
        ratios = []
        for j in ids:
            if i == j:
                continue
            sep = math.dist(model.centers[i], model.centers[j])
            ratios.append((spread[i] + spread[j]) / sep if sep > 0 else math.inf)
        worst.append(max(ratios))
    return sum(worst) / len(worst), msd


def raw_centroids(centroids: DataFrame, scalers: DataFrame, model_name: str) -> DataFrame:
    """A stored model's centres in raw feature units: one row per cluster and feature.

    ``numerical_value = feature_value * std + mean`` with the scaler row of
    the same model and feature. Copies of model rows collapse.
    """
    c = centroids.where(F.col("model_name") == model_name).dropDuplicates(["centroid_id", "feature"])
    s = (
        scalers.where(F.col("model_name") == model_name)
        .dropDuplicates(["feature"])
        .select("feature", "mean", "std")
    )
    return c.join(s, "feature").select(
        "centroid_id", "feature",
        (F.col("feature_value") * F.col("std") + F.col("mean")).alias("numerical_value"),
    )


def _pivot(raw: DataFrame, features: dict[str, str]) -> DataFrame:
    return raw.groupBy("centroid_id").agg(*[
        F.max(F.when(F.col("feature") == f, F.col("numerical_value"))).alias(alias)
        for f, alias in features.items()
    ])


def centroid_profile(raw: DataFrame) -> DataFrame:
    """One readable profile per cluster, fastest first; rounding half away from zero."""
    wide = _pivot(raw, {
        "transaction_count": "tx", "unique_players": "up",
        "total_quantity": "tq", "avg_price": "ap",
    })
    return wide.select(
        "centroid_id",
        F.round("tx", 1).alias("avg_transactions_per_min"),
        F.round("up", 1).alias("avg_unique_players"),
        F.round("tq", 0).alias("avg_quantity"),
        F.round("ap", 2).alias("avg_price"),
    ).orderBy(F.desc_nulls_last("avg_transactions_per_min"), "centroid_id")


def cluster_stats(raw: DataFrame) -> DataFrame:
    """Speed and distinct players per cluster, the short form of the profile."""
    return centroid_profile(raw).select(
        "centroid_id", "avg_transactions_per_min", "avg_unique_players"
    )


def bot_cluster(raw: DataFrame) -> DataFrame:
    """The cluster with the most transactions per distinct player (ties: lowest id).

    Clusters whose player centre is 0 or below cannot be a bot farm and are
    skipped; with none left the result is empty.
    """
    wide = _pivot(raw, {"transaction_count": "transaction_count", "unique_players": "unique_players"})
    ratio = F.col("transaction_count") / F.col("unique_players")
    return (
        wide.where(F.col("unique_players") > 0)
        .withColumn("ratio", ratio)
        .where(F.col("ratio").isNotNull())
        .orderBy(F.desc("ratio"), "centroid_id")
        .limit(1)
        .select("centroid_id", "transaction_count", "unique_players", "ratio")
    )


def normal_cluster(features: DataFrame, model: KMeansModel) -> int | None:
    """The cluster holding the most rows (ties: lowest id), i.e. normal behaviour."""
    sizes = _per_cluster(assign(features, model), F.count(F.lit(1)).alias("n"))
    if not sizes:
        return None
    return min(sizes, key=lambda cid: (-sizes[cid]["n"], cid))


def compare_to_normal(suspects: DataFrame, features: DataFrame, model: KMeansModel, raw: DataFrame) -> DataFrame:
    """Each suspect's action rate beside the normal cluster's rate, with the multiple."""
    normal = normal_cluster(features, model)
    apm = None
    if normal is not None:
        row = raw.where(
            (F.col("centroid_id") == normal) & (F.col("feature") == "transaction_count")
        ).select("numerical_value").first()
        apm = row[0] if row else None
    normal_apm = F.lit(apm).cast("double")
    return suspects.select(
        "player_id", "item_id", "minute_window", "actions_per_minute",
        F.lit(normal).cast("bigint").alias("normal_centroid_id"),
        normal_apm.alias("normal_apm"),
        F.when(normal_apm != 0, F.col("actions_per_minute") / normal_apm).alias("apm_ratio"),
    )


# ---------------------------------------------------------------- training


# Most rows that one part of the training rows holds.
PART_ROWS = 4_000_000


def in_parts(df: DataFrame) -> DataFrame:
    """``df`` dealt to parts and sorted in each by its own values, so that equal tables give equal parts.

    Sums over a part then always add up in the same order, however the table was partitioned before.
    """
    # Rows are counted before they are dealt out; kept meanwhile, they aren't worked out twice.
    kept = df.storageLevel == StorageLevel.NONE
    if kept:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = max(8, df.count() // PART_ROWS)
        return lineage_cut(df.repartition(parts, *df.columns).sortWithinPartitions(*df.columns))
    finally:
        if kept:
            df.unpersist()


def totals(df: DataFrame, by: list[str], **sums) -> dict[tuple, dict[str, float]]:
    """Exactly repeatable sums of the rows of :func:`in_parts` for each value of ``by``."""
    rows = df.groupBy(F.spark_partition_id().alias("_part"), *by).agg(*[e.alias(n) for n, e in sums.items()]).collect()
    found: dict[tuple, list] = {}
    for r in rows:
        found.setdefault(tuple(r[c] for c in by), []).append(r)
    # fsum rounds once, so the order of the parts doesn't matter either.
    return {key: {n: math.fsum(r[n] or 0 for r in rs) for n in sums} for key, rs in found.items()}


def fit_standardizer(df: DataFrame, cols) -> Scaler:
    """Mean and population standard deviation per column; a deviation of 0 becomes 1."""
    sums = totals(df, [], **{f"n_{c}": F.count(c) for c in cols}, **{f"s_{c}": F.sum(F.col(c).cast("double")) for c in cols}).get((), {})
    means = tuple(sums[f"s_{c}"] / sums[f"n_{c}"] if sums.get(f"n_{c}") else 0.0 for c in cols)
    squares = totals(df, [], **{c: F.sum(F.pow(F.col(c) - F.lit(m), F.lit(2))) for c, m in zip(cols, means)}).get((), {})
    stds = tuple(math.sqrt(squares[c] / sums[f"n_{c}"]) or 1.0 if sums.get(f"n_{c}") else 1.0 for c in cols)
    return Scaler(tuple(cols), means, stds)


def first_centers(z: DataFrame, zcols: list[str], k: int, seed: int) -> list[tuple[float, ...]]:
    """Starting centres drawn one by one, each row with a chance in proportion to its squared distance from those before.

    A row's luck is a hash of its values and the seed; the row that would come up first in a
    race at a speed of its distance is taken. Each draw is one aggregation over all rows.
    """
    luck = -F.log((F.xxhash64(*z.columns, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52))
    chosen: list[tuple[float, ...]] = []
    while len(chosen) < k:
        space = KMeansModel("", Scaler(tuple(zcols), (0.0,) * len(zcols), (1.0,) * len(zcols)), dict(enumerate(chosen)))
        distance = nearest_center([F.col(c) for c in zcols], space)["d2"] if chosen else F.lit(1.0)
        row = z.where(distance > 0).agg(F.min_by(F.struct(*zcols), F.struct(luck / distance, *zcols)).alias("c")).first()
        if row.c is None:
            break
        chosen.append(tuple(row.c))
    return chosen


def train_kmeans(
    features: DataFrame,
    cols,
    k: int = 5,
    seed: int = 42,
    name: str = "kmeans",
    max_iter: int = 300,
) -> KMeansModel:
    """Train k-means on standardised ``cols`` and return ids in raw-centre order.

    Lloyd iterations, one aggregation each, run until no centre moves, so every centre is
    exactly the mean of the rows nearest to it. Empty clusters are dropped. Columns besides
    ``cols`` only tell rows apart. The same rows and seed give the same model, however they are partitioned.
    """
    cols = list(cols)
    features = in_parts(features)
    scaler = fit_standardizer(features, cols)
    zcols = [f"_z{i}" for i in range(len(cols))]
    keys = [c for c in features.columns if c not in cols]
    z = features.select(*keys, *[e.alias(n) for e, n in zip(zscores_null_as_zero(cols, scaler), zcols)])
    z = z.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = dict(enumerate(first_centers(z, zcols, k, seed), start=1))
        for _ in range(max_iter):
            if not centers:
                break
            model = KMeansModel(name, Scaler(tuple(zcols), (0.0,) * len(cols), (1.0,) * len(cols)), centers)
            sums = totals(assign(z, model), ["centroid_id"], _n=F.count("*"), **{c: F.sum(c) for c in zcols})
            moved = {cid: tuple(r[c] / r["_n"] for c in zcols) for (cid,), r in sums.items()}
            settled = moved == centers
            centers = moved
            if settled:
                break
        else:
            raise RuntimeError(f"k-means did not settle within {max_iter} passes; raise max_iter")
    finally:
        z.unpersist()
    raw = {cid: tuple(v * s + m for v, s, m in zip(c, scaler.stds, scaler.means)) for cid, c in centers.items()}
    order = sorted(centers, key=lambda cid: raw[cid])
    return KMeansModel(name, scaler, {new: centers[old] for new, old in enumerate(order, start=1)})


def model_table(spark, model: KMeansModel) -> DataFrame:
    """Per cluster and feature: raw centre, feature mean and std."""
    rows = []
    for cid, center in sorted(model.centers.items()):
        raw = model.raw_center(cid)
        for f, value, m, s in zip(model.features, raw, model.scaler.means, model.scaler.stds):
            rows.append((cid, f, float(value), float(m), float(s)))
    return spark.createDataFrame(
        rows, "centroid_id int, feature string, numerical_value double, feature_mean double, feature_std double"
    )
