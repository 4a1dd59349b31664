"""Hourly verdict share against a pandas and NumPy brute force."""

import os

import numpy as np
import pandas as pd
import pytest

from tests.helpers import events_frame
from tripwire.operators import autoencoder as ae
from tripwire.operators import features as feat
from tripwire.plans import autoencoder as jobs
from tripwire.plans.inputs import autoencoder
from tripwire.sources.models import Autoencoder, Layer


def _numpy_forward(net, x):
    a = np.asarray(x, dtype=float)
    for layer in net.layers:
        z = a @ np.array(layer.weights).T + np.array(layer.biases)
        a = np.maximum(z, 0) if layer.activation == "relu" else z
    return a


def _brute_drift(events: pd.DataFrame, net) -> pd.DataFrame:
    ev = events[events["player_id"].notna()].copy()
    ev["minute"] = pd.to_datetime(ev["event_timestamp"], utc=True).dt.floor("min")
    vec = ev.groupby(["player_id", "minute"], dropna=False).agg(
        c=("event_id", "size"), q=("quantity", "sum"), p=("price_per_item", "mean")).reset_index()
    x = np.stack([vec["c"], vec["q"].fillna(0), np.ones(len(vec)), vec["p"].fillna(0)], axis=1).astype(float)
    z = (x - np.array(ae.BASELINE.means)) / (np.array(ae.BASELINE.stds) + ae.BASELINE_EPS)
    err = np.mean((z - _numpy_forward(net, z)) ** 2, axis=1) if len(z) else np.zeros(0)
    vec["anomaly"] = (err > ae.VERDICT_THRESHOLD).astype(int)
    vec["hour"] = vec["minute"].dt.floor("h")
    out = vec.groupby("hour", dropna=False).agg(scored=("anomaly", "size"), anomalies=("anomaly", "sum"))
    return out.reset_index()


def _as_pairs(frame, hour_col):
    hours = pd.to_datetime(frame[hour_col], utc=True)
    return sorted(
        ("none" if pd.isna(h) else h.isoformat(), int(s), int(a))
        for h, s, a in zip(hours, frame["scored"], frame["anomalies"])
    )


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_drift_matches_brute_force(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = jobs.verdict_drift(spark, folder).toPandas()
    assert list(got.columns) == ["period_start", "scored", "anomalies", "anomaly_share"]
    expected = _brute_drift(pd.read_parquet(os.path.join(folder, "game_events.parquet")), autoencoder(spark, folder))
    assert _as_pairs(got, "period_start") == _as_pairs(expected, "hour")
    assert np.allclose(got["anomaly_share"], got["anomalies"] / got["scored"])


def _flagging_network():
    """Identity-like weights that reconstruct z as 0, so the error is mean(z^2)."""
    sizes = (4, 8, 4, 2, 4, 8, 4)
    layers = tuple(
        Layer(tuple(tuple(0.0 for _ in range(fin)) for _ in range(fout)), tuple(0.0 for _ in range(fout)),
              "relu" if i < 5 else "linear")
        for i, (fin, fout) in enumerate(zip(sizes[:-1], sizes[1:]))
    )
    return Autoencoder("zero", layers)


def test_drift_counts_hand_built_rows(spark):
    # Made-up events: a bot minute at 10:05, two quiet players, a repeated row,
    # a NULL quantity and price, a NULL player and an event without a time.
    rows = [(i, "2026-03-20 10:05:10", "bot", 7, 1, "pickup", 1, 5.0) for i in range(400)]
    rows += [
        (1001, "2026-03-20 10:20:00", "alice", 7, 1, "pickup", 1, 100000.0),
        (1001, "2026-03-20 10:20:00", "alice", 7, 1, "pickup", 1, 100000.0),
        (1002, "2026-03-20 11:00:00", "bob", 7, 2, "drop", None, None),
        (1003, "2026-03-20 11:30:00", None, 7, 2, "drop", 3, 1.0),
        (1004, None, "carol", 7, 2, "drop", 3, 1.0),
    ]
    df = events_frame(spark, rows)
    verdicts = ae.score_vectors(feat.player_minute_vectors(df), _flagging_network(), ["minute_window"])
    got = {(str(r.period_start) if r.period_start else None): (r.scored, r.anomalies)
           for r in ae.verdict_drift(verdicts).collect()}
    # The bot's 400 actions are a z of 37.2 on speed: error far above 10.
    assert got == {"2026-03-20 10:00:00": (2, 1), "2026-03-20 11:00:00": (1, 0), None: (1, 0)}
