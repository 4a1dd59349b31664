"""Stored model parameters: k-means centres, scalers and autoencoder weights.

Models are tiny (a handful of centres, 174 network weights), so their
parameters are brought to the driver once, after a size check, and turned
into literal column expressions. Scoring then needs no join and stays inside
whole-stage code generation however large the scored table is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.sources.sinks import read_newest, replace_table

# Upper bound on the rows of one stored model; a larger model table is an
# error, not something to pull to the driver.
MAX_MODEL_ROWS = 100_000


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and standard deviation, in feature order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def mean_of(self, feature: str) -> float:
        return self.means[self.features.index(feature)]

    def std_of(self, feature: str) -> float:
        return self.stds[self.features.index(feature)]


@dataclass(frozen=True)
class KMeansModel:
    """Centres in standardised units, keyed by cluster id, plus the scaler."""

    name: str
    scaler: Scaler
    centers: dict[int, tuple[float, ...]] = field(default_factory=dict)

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def raw_center(self, cluster: int) -> tuple[float, ...]:
        z = self.centers[cluster]
        return tuple(v * s + m for v, s, m in zip(z, self.scaler.stds, self.scaler.means))


@dataclass(frozen=True)
class Layer:
    """One dense layer: ``weights[j][i]`` connects input i to output unit j."""

    weights: tuple[tuple[float, ...], ...]
    biases: tuple[float, ...]
    activation: str

    @property
    def inputs(self) -> int:
        return len(self.weights[0]) if self.weights else 0


@dataclass(frozen=True)
class Autoencoder:
    name: str
    layers: tuple[Layer, ...]


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"{what} has more than {MAX_MODEL_ROWS} rows; not a model table")
    return rows


def load_scaler(scalers: DataFrame, model_name: str) -> Scaler:
    """The scaler rows of one model, ordered by ``feature_index``; copies collapse."""
    rows = _bounded_rows(
        scalers.where(F.col("model_name") == model_name)
        .select("feature_index", "feature", "mean", "std"),
        f"scaler of {model_name}",
    )
    by_index = {r["feature_index"]: r for r in rows}
    ordered = [by_index[i] for i in sorted(by_index)]
    return Scaler(
        tuple(r["feature"] for r in ordered),
        tuple(float(r["mean"]) for r in ordered),
        tuple(float(r["std"]) for r in ordered),
    )


def load_kmeans(centroids: DataFrame, scalers: DataFrame, model_name: str) -> KMeansModel:
    """A stored k-means model. Centres are kept in standardised units.

    A centre lacking a feature gets 0 there, the standardised mean.
    """
    scaler = load_scaler(scalers, model_name)
    rows = _bounded_rows(
        centroids.where(F.col("model_name") == model_name)
        .select("centroid_id", "feature", "feature_value"),
        f"centroids of {model_name}",
    )
    values: dict[int, dict[str, float]] = {}
    for r in rows:
        values.setdefault(int(r["centroid_id"]), {})[r["feature"]] = float(r["feature_value"])
    centers = {
        cid: tuple(values[cid].get(f, 0.0) for f in scaler.features)
        for cid in sorted(values)
    }
    return KMeansModel(model_name, scaler, centers)


def load_autoencoder(weights: DataFrame, model_name: str) -> Autoencoder:
    """Dense layers of a stored autoencoder, ordered by layer and unit."""
    rows = _bounded_rows(
        weights.where(F.col("model_name") == model_name)
        .select("layer", "unit", "activation", "bias", "weights"),
        f"weights of {model_name}",
    )
    by_layer: dict[int, dict[int, object]] = {}
    for r in rows:
        by_layer.setdefault(int(r["layer"]), {})[int(r["unit"])] = r
    layers = []
    for number in sorted(by_layer):
        units = [by_layer[number][u] for u in sorted(by_layer[number])]
        layers.append(Layer(
            tuple(tuple(float(w) for w in u["weights"]) for u in units),
            tuple(float(u["bias"]) for u in units),
            units[0]["activation"],
        ))
    if not layers:
        raise ValueError(f"no weights stored for model {model_name}")
    return Autoencoder(model_name, tuple(layers))


# ---------------------------------------------------------------- storage
#
# A stored model is one Parquet table: centre rows, scaler rows, layer rows
# and a threshold row side by side, told apart by ``kind``. A model and its
# scaler are replaced together, so a reader never sees one without the other.

STORED_MODEL_SCHEMA = (
    "model_name string, kind string, centroid_id bigint, feature_index int, feature string, "
    "value double, mean double, std double, layer int, unit int, activation string, "
    "bias double, weights array<double>"
)


def _write_model(spark, rows, path):
    replace_table(spark.createDataFrame(rows, STORED_MODEL_SCHEMA).coalesce(1), path)


def _scaler_rows(name, scaler):
    return [
        (name, "scaler", None, i, f, None, float(m), float(s), None, None, None, None, None)
        for i, (f, m, s) in enumerate(zip(scaler.features, scaler.means, scaler.stds))
    ]


def save_kmeans(spark, model: KMeansModel, path: str) -> None:
    """Store centres (standardised units) with the scaler, replacing ``path``."""
    rows = _scaler_rows(model.name, model.scaler)
    for cid, center in sorted(model.centers.items()):
        for f, v in zip(model.features, center):
            rows.append((model.name, "centroid", cid, None, f, float(v), None, None, None, None, None, None, None))
    _write_model(spark, rows, path)


def read_kmeans(spark, path: str) -> KMeansModel:
    stored = read_newest(spark, path)
    name_row = stored.select("model_name").first()
    name = name_row[0] if name_row else ""
    cents = stored.where("kind = 'centroid'").select(
        "model_name", "centroid_id", "feature", F.col("value").alias("feature_value"))
    scal = stored.where("kind = 'scaler'").select("model_name", "feature_index", "feature", "mean", "std")
    return load_kmeans(cents, scal, name)


def save_model_tables(centroids: DataFrame, scalers: DataFrame, model_name: str, path: str) -> None:
    """Store one model's rows of the centroid and scaler tables together, exactly."""
    spark = centroids.sparkSession
    cents = centroids.where(F.col("model_name") == model_name).dropDuplicates(["centroid_id", "feature"])
    scal = scalers.where(F.col("model_name") == model_name).dropDuplicates(["feature_index"])
    both = cents.select(
        "model_name", F.lit("centroid").alias("kind"), "centroid_id",
        F.lit(None).cast("int").alias("feature_index"), "feature",
        F.col("feature_value").alias("value"), F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("std"),
    ).unionByName(scal.select(
        "model_name", F.lit("scaler").alias("kind"), F.lit(None).cast("bigint").alias("centroid_id"),
        "feature_index", "feature", F.lit(None).cast("double").alias("value"), "mean", "std",
    ))
    for c, t in (("layer", "int"), ("unit", "int"), ("activation", "string"), ("bias", "double"),
                 ("weights", "array<double>")):
        both = both.withColumn(c, F.lit(None).cast(t))
    rows = _bounded_rows(both, f"model {model_name}")
    _write_model(spark, rows, path)


def read_model_tables(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """The stored centroid rows and scaler rows, in the input tables' shape."""
    stored = read_newest(spark, path)
    cents = stored.where("kind = 'centroid'").select(
        "model_name", "centroid_id", "feature", F.col("value").alias("feature_value"))
    scal = stored.where("kind = 'scaler'").select("model_name", "feature_index", "feature", "mean", "std")
    return cents, scal


def save_autoencoder(spark, net: Autoencoder, scaler: Scaler, threshold: float | None, path: str) -> None:
    """Store weights, scaler and error threshold together, replacing ``path``."""
    rows = _scaler_rows(net.name, scaler)
    rows.append((net.name, "threshold", None, None, None, threshold, None, None, None, None, None, None, None))
    for number, layer in enumerate(net.layers, start=1):
        for unit, (weights, bias) in enumerate(zip(layer.weights, layer.biases)):
            rows.append((net.name, "layer", None, None, None, None, None, None, number, unit,
                         layer.activation, float(bias), [float(w) for w in weights]))
    _write_model(spark, rows, path)


def read_autoencoder(spark, path: str) -> tuple[Autoencoder, Scaler, float | None]:
    stored = read_newest(spark, path)
    name = stored.select("model_name").first()[0]
    net = load_autoencoder(stored.where("kind = 'layer'"), name)
    scaler = load_scaler(stored.where("kind = 'scaler'"), name)
    t = stored.where("kind = 'threshold'").select("value").first()
    return net, scaler, (t[0] if t else None)
