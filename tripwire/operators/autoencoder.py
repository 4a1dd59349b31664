"""Dense autoencoder: standardise, reconstruct, score, threshold and train.

A vector that reconstructs badly is unlike the history the network learnt
from. The error is the mean of the four squared differences between the
standardised input and its reconstruction; a verdict compares it with a
threshold. Scoring is a chain of projections (one per layer) with the
weights as literals, so it runs in generated code on any number of rows,
in batch and streaming alike.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.functions.time import minute_of
from tripwire.functions.vectors import forward, mean_squared_difference, zscores_of_filled
from tripwire.operators.clustering import fit_standardizer, in_parts
from tripwire.operators.features import FEATURES
from tripwire.operators.quantiles import exact_quantiles
from tripwire.sources.models import Autoencoder, Layer, Scaler

# The fixed normal-behaviour baseline the live scorer standardises with:
# mean and standard deviation of transaction_count, total_quantity,
# unique_players and avg_price, estimated from the normal cluster.
BASELINE = Scaler(FEATURES, (27.8, 50000.0, 1.0, 100000.0), (10.0, 20000.0, 1.0, 50000.0))
# Added to every standard deviation of the baseline to avoid division by zero.
BASELINE_EPS = 0.000001
VERDICT_THRESHOLD = 10.0
ANOMALY, NORMAL = "ANOMALY", "NORMAL"

RECON_NAMES = tuple(f"recon_{f}" for f in FEATURES)


def fit_scaler(history: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Mean and population standard deviation (0 becomes 1) of each feature.

    One aggregation pass; the result is one row per feature, in order.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    wide = history.agg(*aggs)
    parts = [
        F.struct(
            F.lit(i).alias("feature_index"), F.lit(c).alias("feature"),
            F.col(f"m_{c}").alias("mean"),
            F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("std"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def scaler_from_table(table: DataFrame) -> Scaler:
    rows = sorted(table.collect(), key=lambda r: r["feature_index"])
    return Scaler(
        tuple(r["feature"] for r in rows),
        tuple(float(r["mean"] or 0.0) for r in rows),
        tuple(float(r["std"]) if r["std"] else 1.0 for r in rows),
    )


def standardized(df: DataFrame, scaler: Scaler, cols: Sequence[str] = FEATURES, eps: float = 0.0,
                 keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """``keep`` columns plus ``_z0.._z3``: NULL features as 0, then z-scored."""
    names = [f"_z{i}" for i in range(len(cols))]
    exprs = zscores_of_filled(cols, scaler, eps)
    return df.select(*keep, *[e.alias(n) for e, n in zip(exprs, names)]), names


def reconstruct(df: DataFrame, net: Autoencoder, scaler: Scaler, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the reconstruction of each feature, standardised units."""
    z, names = standardized(df, scaler, keep=keep)
    out, outputs = forward(z, names, net)
    return out.select(*keep, *[F.col(o).alias(r) for o, r in zip(outputs, RECON_NAMES)])


def reconstruction_errors(df: DataFrame, net: Autoencoder, scaler: Scaler, keep: Sequence[str],
                          eps: float = 0.0, name: str = "reconstruction_error") -> DataFrame:
    """``keep`` columns plus the mean squared reconstruction error."""
    z, names = standardized(df, scaler, eps=eps, keep=keep)
    out, outputs = forward(z, names, net)
    return out.select(*keep, mean_squared_difference(names, outputs).alias(name))


def error_threshold(errors: DataFrame, q: float = 0.99, col: str = "reconstruction_error") -> DataFrame:
    """One row: the exact linear ``q`` quantile of the errors and their count."""
    spark = errors.sparkSession
    row = exact_quantiles(errors, col, [q], names=["threshold"], count_name="training_rows").first()
    if row is None:
        return spark.createDataFrame([(None, 0)], "threshold double, training_rows bigint")
    return spark.createDataFrame([(float(row["threshold"]), int(row["training_rows"]))],
                                 "threshold double, training_rows bigint")


def approx_error_threshold(errors: DataFrame, q: float = 0.99, col: str = "reconstruction_error",
                           accuracy: int = 10_000) -> DataFrame:
    """The ``q`` quantile from a bounded-memory sketch (rank error ``1/accuracy``)."""
    return errors.agg(
        F.percentile_approx(col, q, accuracy).cast("double").alias("threshold"),
        F.count(col).alias("training_rows"),
    )


def score_vectors(vectors: DataFrame, net: Autoencoder, keep: Sequence[str],
                  baseline: Scaler = BASELINE, threshold: float = VERDICT_THRESHOLD) -> DataFrame:
    """Verdict columns for player vectors scored against the fixed baseline.

    NULL features count as 0. The verdict compares the unrounded error; the
    reported ``anomaly_score`` is rounded to 2 places, half to even.
    """
    errors = reconstruction_errors(
        vectors, net, baseline, keep=list(keep) + ["transaction_count", "total_quantity"],
        eps=BASELINE_EPS, name="_error",
    )
    return errors.select(
        *keep,
        F.col("transaction_count").alias("apm"),
        F.col("total_quantity").alias("volume"),
        F.lit(baseline.means[0]).alias("baseline_apm"),
        F.lit(baseline.means[1]).alias("baseline_volume"),
        F.bround("_error", 2).alias("anomaly_score"),
        F.lit(float(threshold)).alias("threshold"),
        F.when(F.col("_error") > F.lit(float(threshold)), F.lit(ANOMALY)).otherwise(F.lit(NORMAL)).alias("verdict"),
    )


def baseline_zscores(vectors: DataFrame, keep: Sequence[str] = ("player_id",), baseline: Scaler = BASELINE) -> DataFrame:
    """Each vector standardised by the fixed baseline (``std + 1e-6``), NULL as 0."""
    exprs = zscores_of_filled(FEATURES, baseline, BASELINE_EPS)
    return vectors.select(*keep, *[e.alias(f"z_{f}") for e, f in zip(exprs, FEATURES)])


def explain(verdicts: DataFrame, baseline: Scaler = BASELINE) -> DataFrame:
    """How many times the baseline speed and volume a player's busiest minute is."""
    return verdicts.select(
        "player_id", "verdict",
        (F.col("apm") / F.lit(baseline.means[0])).alias("apm_multiple"),
        (F.col("volume") / F.lit(baseline.means[1])).alias("volume_multiple"),
    )



def verdict_drift(verdicts: DataFrame, time_col: str = "minute_window", grain: str = "hour") -> DataFrame:
    """Share of ANOMALY verdicts per period of the scored minutes.

    A share that creeps up over hours points to a stale model or a new
    exploit wave; a share stuck at zero to a model that no longer fires.
    One partial-and-final aggregation keyed by the period: a busy hour is
    pre-aggregated map-side. Verdicts without a time form their own period.
    """
    counts = verdicts.groupBy(minute_of(time_col, grain).alias("period_start")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum(F.when(F.col("verdict") == F.lit(ANOMALY), 1).otherwise(0)).cast("bigint").alias("anomalies"),
    )
    return counts.withColumn("anomaly_share", F.col("anomalies") / F.col("scored"))

# ---------------------------------------------------------------- training

LAYER_SIZES = (4, 8, 4, 2, 4, 8, 4)
# Rows on which training starts, and the step lengths that each pass over all rows tries at once.
START_ROWS = 50_000
STEP_LENGTHS = (4.0, 1.0, 0.25, 0.0625)
# Earlier steps from which the curvature of the loss is estimated.
REMEMBERED_STEPS = 10


@dataclass
class TrainedAutoencoder:
    net: Autoencoder
    scaler: Scaler
    threshold: float | None
    training_rows: int


def _init_params(sizes, seed):
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        w = rng.normal(0.0, math.sqrt(2.0 / fan_in), size=(fan_out, fan_in))
        b = np.full(fan_out, 0.01)
        params += [w, b]
    return params


def _flatten(params):
    return np.concatenate([p.ravel() for p in params])


def _unflatten(flat, sizes):
    params, at = [], 0
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        w = flat[at:at + fan_in * fan_out].reshape(fan_out, fan_in)
        at += fan_in * fan_out
        b = flat[at:at + fan_out]
        at += fan_out
        params += [w, b]
    return params


def mlp_loss_and_grads(params, x):
    """Mean squared reconstruction error of batch ``x`` and its gradients.

    ReLU on every layer but the last, which is linear.
    """
    n_layers = len(params) // 2
    acts, pre = [x], []
    for layer in range(n_layers):
        w, b = params[2 * layer], params[2 * layer + 1]
        z = acts[-1] @ w.T + b
        pre.append(z)
        acts.append(np.maximum(z, 0.0) if layer < n_layers - 1 else z)
    diff = acts[-1] - x
    loss = float(np.mean(diff * diff))
    grad = 2.0 * diff / diff.size
    grads = [None] * len(params)
    for layer in reversed(range(n_layers)):
        if layer < n_layers - 1:
            grad = grad * (pre[layer] > 0)
        grads[2 * layer] = grad.T @ acts[layer]
        grads[2 * layer + 1] = grad.sum(axis=0)
        grad = grad @ params[2 * layer]
    return loss, grads


def mlp_loss(params, x) -> float:
    """The loss of :func:`mlp_loss_and_grads` alone, in a third of the time."""
    out = x
    for layer in range(0, len(params), 2):
        out = out @ params[layer].T + params[layer + 1]
        if layer < len(params) - 2:
            out = np.maximum(out, 0.0)
    diff = out - x
    return float(np.mean(diff * diff))


def _adam_epoch(x, flat, m, v, step, sizes, rng, batch_size, lr, beta1=0.9, beta2=0.999, eps=1e-7):
    order = rng.permutation(len(x))
    for start in range(0, len(x), batch_size):
        batch = x[order[start:start + batch_size]]
        _, grads = mlp_loss_and_grads(_unflatten(flat, sizes), batch)
        g = _flatten(grads)
        step += 1
        m = beta1 * m + (1 - beta1) * g
        v = beta2 * v + (1 - beta2) * g * g
        m_hat = m / (1 - beta1 ** step)
        v_hat = v / (1 - beta2 ** step)
        flat = flat - lr * m_hat / (np.sqrt(v_hat) + eps)
    return flat, m, v, step


def train_autoencoder(
    history: DataFrame,
    keys: Sequence[str] = ("item_id", "location_id", "minute_window"),
    cols: Sequence[str] = FEATURES,
    epochs: int = 20,
    batch_size: int = 64,
    learning_rate: float = 0.001,
    passes: int = 20,
    seed: int = 42,
    q: float = 0.99,
    name: str = "autoencoder",
) -> TrainedAutoencoder:
    """Train the 4-8-4-2-4-8-4 autoencoder on all rows of ``history``.

    Mini-batch Adam over ``START_ROWS`` rows, chosen by a hash, gives starting weights.
    ``passes`` quasi-Newton steps then lower the mean error of all rows: every
    step sums the gradients of the whole history in Spark, so all parts share one set
    of weights throughout. A pass never raises the error. The same rows and seed give
    the same network, however the rows are partitioned. The threshold is the exact
    ``q`` quantile of the training errors under the final weights.
    """
    sizes = LAYER_SIZES
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]
    # Written once below the shared folder: every pass reads it, and a lost executor
    # re-reads files instead of re-aggregating the event log.
    history = in_parts(history.select(*keys, *filled))
    scaler = fit_standardizer(history, cols)
    z, names = standardized(history, scaler, cols=cols, keep=keys)
    luck = F.xxhash64(*keys, F.lit(seed))
    start = z.orderBy(luck, *keys, *names).limit(START_ROWS).select(*names)
    flat = _starting_weights(start, _flatten(_init_params(sizes, seed)), sizes, seed, epochs, batch_size, learning_rate)
    if flat is None:
        return TrainedAutoencoder(_as_network(_flatten(_init_params(sizes, seed)), sizes, name), scaler, None, 0)
    rows = z.select(*names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        flat = minimize(lambda points: _mean_losses(rows, n, points, sizes), flat, passes)
    finally:
        rows.unpersist()
    net = _as_network(flat, sizes, name)
    errors = reconstruction_errors(history, net, scaler, keep=keys, name="_e")
    threshold = exact_quantiles(errors, "_e", [q], names=["t"]).first()
    return TrainedAutoencoder(net, scaler, threshold["t"], n)


def _matrix(table) -> np.ndarray:
    return np.column_stack([c.to_numpy() for c in table.columns])


def _starting_weights(start: DataFrame, flat, sizes, seed, epochs, batch_size, learning_rate) -> np.ndarray | None:
    """The weights after mini-batch Adam over the few rows of ``start``, in one task; None without rows."""
    def fit(batches):
        x = np.concatenate([np.zeros((0, sizes[0])), *map(_matrix, batches)])
        rng = np.random.default_rng(seed)
        weights, m, v, step = flat, np.zeros_like(flat), np.zeros_like(flat), 0
        for _ in range(epochs):
            weights, m, v, step = _adam_epoch(x, weights, m, v, step, sizes, rng, batch_size, learning_rate)
        if len(x):
            yield pa.RecordBatch.from_arrays([pa.array([weights])], names=["weights"])

    fitted = start.coalesce(1).mapInArrow(fit, "weights array<double>").first()
    return np.array(fitted["weights"]) if fitted else None


def _mean_losses(rows: DataFrame, n: int, points: Sequence[np.ndarray], sizes) -> list[tuple[float, np.ndarray | None]]:
    """Mean loss over all ``n`` rows at each of several weight vectors, in one pass, and the gradient at one of them.

    That is the only point, or the full step, which is kept most often. Each part adds up its own
    rows. The parts' sums are added as decimals, whose order doesn't matter.
    """
    graded = STEP_LENGTHS.index(1.0) if len(points) > 1 else 0

    def add_up(batches):
        sums = np.zeros(len(points) + len(points[0]))
        for batch in batches:
            x = _matrix(batch)
            losses, grads = [], None
            for i, flat in enumerate(points):
                params = _unflatten(flat, sizes)
                if i == graded:
                    loss, grads = mlp_loss_and_grads(params, x)
                else:
                    loss = mlp_loss(params, x)
                losses.append(loss)
            sums += np.r_[losses, _flatten(grads)] * (len(x) / n)
        # A step that is far too long may overflow; any huge loss rules it out.
        sums = np.nan_to_num(sums, nan=1e9).clip(-1e9, 1e9)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["at", "value"])

    sums = rows.mapInArrow(add_up, "at long, value double").groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(28,18)")).cast("double").alias("value")).toPandas()
    found = sums.sort_values("at")["value"].to_numpy()
    return [(float(loss), found[len(points):] if i == graded else None) for i, loss in enumerate(found[:len(points)])]


def minimize(evaluate, at: np.ndarray, passes: int) -> np.ndarray:
    """Lower a function by limited-memory quasi-Newton steps (BFGS).

    ``evaluate`` returns value and gradient at each of several points; of more than one, it may leave
    gradients out. Every pass tries all ``STEP_LENGTHS`` along one direction and keeps the best, if it
    is lower than before.
    """
    (loss, grad), = evaluate([at])
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    reach = 0.1
    for _ in range(passes):
        direction = _downhill(grad, steps) if steps else -grad * reach / max(float(np.linalg.norm(grad)), 1e-12)
        points = [at + length * direction for length in STEP_LENGTHS]
        found = evaluate(points)
        best = min(range(len(points)), key=lambda i: found[i][0])
        if found[best][0] >= loss:
            # The curvature misled, or the first step was too long: start again with a short one.
            steps, reach = [], reach / 100
            continue
        lower, slope = found[best]
        if slope is None:
            (_, slope), = evaluate([points[best]])
        moved, turned = points[best] - at, slope - grad
        at, loss, grad = points[best], lower, slope
        if moved @ turned > 1e-10 * (turned @ turned):
            steps = [*steps, (moved, turned)][-REMEMBERED_STEPS:]
    return at


def _downhill(grad: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The gradient's opposite, corrected by the curvature met on earlier ``steps``."""
    direction, used = -grad, []
    for moved, turned in reversed(steps):
        used.append((moved @ direction) / (moved @ turned))
        direction = direction - used[-1] * turned
    moved, turned = steps[-1]
    direction = direction * ((moved @ turned) / (turned @ turned))
    for (moved, turned), share in zip(steps, reversed(used)):
        direction = direction + moved * (share - (turned @ direction) / (moved @ turned))
    return direction


def _as_network(flat, sizes, name) -> Autoencoder:
    params = _unflatten(flat, sizes)
    layers = []
    n_layers = len(params) // 2
    for layer in range(n_layers):
        w, b = params[2 * layer], params[2 * layer + 1]
        layers.append(Layer(
            tuple(tuple(float(x) for x in row) for row in w),
            tuple(float(x) for x in b),
            "relu" if layer < n_layers - 1 else "linear",
        ))
    return Autoencoder(name, tuple(layers))


def network_table(spark, trained: TrainedAutoencoder) -> DataFrame:
    """One row per layer and unit: activation, bias, weights and the threshold."""
    rows = []
    for number, layer in enumerate(trained.net.layers, start=1):
        for unit, (weights, bias) in enumerate(zip(layer.weights, layer.biases)):
            rows.append((number, unit, layer.activation, bias, list(weights), trained.threshold))
    return spark.createDataFrame(
        rows, "layer int, unit int, activation string, bias double, weights array<double>, threshold double"
    )
