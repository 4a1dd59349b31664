"""Model scoring and training against NumPy brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.functions.vectors import forward
from tripwire.operators import autoencoder as ae
from tripwire.operators import clustering as cl
from tripwire.operators import profiling as prof
from tripwire.sources.models import Autoencoder, KMeansModel, Layer, Scaler


def _rule_network():
    """A fixed 4-8-4-2-4-8-4 network whose weights follow a simple rule."""
    sizes = (4, 8, 4, 2, 4, 8, 4)
    layers = []
    for l, (fin, fout) in enumerate(zip(sizes[:-1], sizes[1:])):
        w = tuple(tuple(((l + i + 4 * j) % 9 - 3) / 8 for i in range(fin)) for j in range(fout))
        b = tuple(((l + j) % 3) / 8 for j in range(fout))
        layers.append(Layer(w, b, "relu" if l < 5 else "linear"))
    return Autoencoder("rule", tuple(layers))


def _numpy_forward(net, x):
    a = np.asarray(x, dtype=float)
    for layer in net.layers:
        z = a @ np.array(layer.weights).T + np.array(layer.biases)
        a = np.maximum(z, 0) if layer.activation == "relu" else z
    return a


def test_forward_matches_numpy(spark):
    net = _rule_network()
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 4)) * 3
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    out, cols = forward(df, ["a", "b", "c", "d"], net)
    got = np.array([[r[c] for c in cols] for r in out.collect()])
    assert np.allclose(got, _numpy_forward(net, x), atol=1e-12)


def test_verdicts_threshold_and_rounding(spark):
    net = _rule_network()
    rows = [("bug", 4746, 474600, 1.0), ("normal", 28, 50000, 100000.0), ("quiet", 1, None, 0.0)]
    df = spark.createDataFrame(rows, "player_id string, transaction_count bigint, total_quantity bigint, avg_price double")
    df = df.withColumn("unique_players", F.lit(1))
    got = {r.player_id: r for r in ae.score_vectors(df, net, ["player_id"]).collect()}
    for pid, tc, tq, ap in rows:
        z = (np.array([tc, tq or 0, 1, ap]) - np.array(ae.BASELINE.means)) / (np.array(ae.BASELINE.stds) + 1e-6)
        err = float(np.mean((z - _numpy_forward(net, z[None, :])[0]) ** 2))
        assert got[pid].anomaly_score == pytest.approx(round(err, 2), abs=1e-9)
        assert got[pid].verdict == ("ANOMALY" if err > 10 else "NORMAL")
    assert got["quiet"].volume is None


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    params = ae._init_params(ae.LAYER_SIZES, 3)
    x = rng.normal(size=(16, 4))
    _, grads = ae.mlp_loss_and_grads(params, x)
    flat, g = ae._flatten(params), ae._flatten(grads)
    for idx in rng.choice(len(flat), 20, replace=False):
        up, down = flat.copy(), flat.copy()
        up[idx] += 1e-6
        down[idx] -= 1e-6
        lu, _ = ae.mlp_loss_and_grads(ae._unflatten(up, ae.LAYER_SIZES), x)
        ld, _ = ae.mlp_loss_and_grads(ae._unflatten(down, ae.LAYER_SIZES), x)
        assert g[idx] == pytest.approx((lu - ld) / 2e-6, abs=1e-6)


def test_training_lowers_error_and_sets_threshold(spark):
    rng = np.random.default_rng(7)
    latent = rng.normal(size=(3000, 2))
    x = np.column_stack([latent[:, 0] * 3 + 10, latent[:, 0] * 300 + 2000, np.abs(latent[:, 1]) + 1, latent[:, 1] * 50 + 500])
    rows = [(i, 1, None, *map(float, r)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "item_id long, location_id long, minute_window timestamp, transaction_count double, total_quantity double, unique_players double, avg_price double")
    trained = ae.train_autoencoder(df, epochs=20)
    z = (x - np.array(trained.scaler.means)) / np.array(trained.scaler.stds)
    err = np.mean((z - _numpy_forward(trained.net, z)) ** 2, axis=1)
    assert err.mean() <= 0.9 * np.mean(z ** 2)
    assert trained.threshold == pytest.approx(np.quantile(err, 0.99), rel=1e-6)


def test_training_in_parts_gives_one_network_below_its_start(spark, monkeypatch):
    """All rows count, not only those that training starts on, and partitions don't matter."""
    rng = np.random.default_rng(3)
    latent = rng.normal(size=(4000, 2))
    x = np.column_stack([latent[:, 0], latent[:, 0] * 2 + latent[:, 1], latent[:, 1], latent[:, 0] - latent[:, 1]])
    rows = [(i, 1, i % 7, *map(float, r)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, ["item_id", "location_id", "minute_window", *ae.FEATURES])
    monkeypatch.setattr(ae, "START_ROWS", 200)
    z = (x - x.mean(0)) / x.std(0)

    def error(net):
        return np.mean((z - _numpy_forward(net, z)) ** 2)

    start = ae.train_autoencoder(df, passes=0)
    few, many = (ae.train_autoencoder(df.repartition(parts)) for parts in (3, 16))
    assert few.net == many.net and few.threshold == many.threshold
    assert few.training_rows == 4000
    assert error(few.net) < 0.8 * error(start.net)
    assert error(few.net) < 0.5


def test_training_without_rows_gives_no_threshold(spark):
    names = ["item_id", "location_id", "minute_window", *ae.FEATURES]
    trained = ae.train_autoencoder(spark.createDataFrame([], ", ".join(f"{n} long" for n in names)))
    assert (trained.threshold, trained.training_rows, len(trained.net.layers)) == (None, 0, 6)


def test_minimize_finds_the_lowest_point_of_a_narrow_valley():
    def valley(points):
        return [((1 - a) ** 2 + 100 * (b - a * a) ** 2,
                 np.array([-2 * (1 - a) - 400 * a * (b - a * a), 200 * (b - a * a)])) for a, b in points]

    assert np.allclose(ae.minimize(valley, np.array([-1.2, 1.0]), 200), [1, 1], atol=1e-4)


def test_a_pass_over_all_rows_works_out_one_gradient(spark, monkeypatch):
    """Steps of other lengths need only their loss, which is the same without a gradient."""
    rows = spark.createDataFrame([tuple(map(float, x)) for x in np.random.default_rng(3).normal(size=(50, 4))], "a double, b double, c double, d double")
    flat = ae._flatten(ae._init_params(ae.LAYER_SIZES, 1))
    points = [flat * (1 + length) for length in ae.STEP_LENGTHS]
    found = ae._mean_losses(rows, 50, points, ae.LAYER_SIZES)
    assert sum(grad is not None for _, grad in found) == 1
    for point, (loss, grad) in zip(points, found):
        (alone, slope), = ae._mean_losses(rows, 50, [point], ae.LAYER_SIZES)
        assert loss == alone and (grad is None or np.array_equal(grad, slope))


def test_training_rows_are_worked_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    rows = spark.range(100).mapInArrow(count, "id long")
    assert (cl.in_parts(rows).count(), worked_out.value) == (100, 100)


def test_kmeans_recovers_planted_clusters_and_centres_are_means(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0, 0], [10, 10], [0, 20]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(200, 2)) for c in centres])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double")
    model = cl.train_kmeans(df, ["x", "y"], k=3, seed=1)
    raw = np.array([model.raw_center(c) for c in sorted(model.centers)])
    assert np.allclose(np.sort(raw[:, 0]), np.sort(centres[:, 0]), atol=0.3)
    assigned = cl.assign(df, model).toPandas()
    for cid, group in assigned.groupby("centroid_id"):
        assert np.allclose(group[["x", "y"]].mean().to_numpy(), model.raw_center(cid), rtol=1e-6, atol=1e-9)
    again = cl.train_kmeans(df, ["x", "y"], k=3, seed=1)
    assert all(np.allclose(again.centers[c], model.centers[c]) for c in model.centers)


def test_detect_anomalies_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    pts = rng.normal(size=(400, 2))
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "k long, x double, y double")
    model = KMeansModel("m", Scaler(("x", "y"), (0.0, 0.0), (1.0, 1.0)), {1: (-1.0, 0.0), 2: (1.0, 0.0)})
    got = cl.detect_anomalies(df, model).toPandas().sort_values("k")
    d = np.stack([np.hypot(pts[:, 0] - c[0], pts[:, 1] - c[1]) for c in ([-1, 0], [1, 0])], axis=1)
    ids = d.argmin(axis=1)
    dist = d[np.arange(len(pts)), ids]
    radius = np.array([math.sqrt(np.mean(dist[ids == i] ** 2)) for i in (0, 1)])
    nd = dist / radius[ids]
    assert np.allclose(got["normalized_distance"], nd)
    assert (got["is_anomaly"].to_numpy() == (nd > np.quantile(nd, 0.95))).all()
    db, msd = cl.evaluate(df, model)
    assert msd == pytest.approx(np.mean(dist ** 2))
    s = [dist[ids == i].mean() for i in (0, 1)]
    assert db == pytest.approx((s[0] + s[1]) / 2.0)


def test_histogram_matches_numpy_and_constant_column(spark):
    rng = np.random.default_rng(9)
    vals = rng.integers(0, 1000, 500).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "total_quantity double")
    hist = prof.histogram(df, "total_quantity", 50).orderBy("bin").toPandas()
    counts, _ = np.histogram(vals, bins=50)
    assert hist["count"].tolist() == counts.tolist()
    const = spark.createDataFrame([(5.0,), (5.0,)], "total_quantity double")
    c = prof.histogram(const, "total_quantity", 4).orderBy("bin").toPandas()
    assert c["bin_start"].iloc[0] == 4.5 and c["count"].tolist() == [0, 0, 2, 0]
