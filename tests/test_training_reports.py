"""Laws of the trained models and of the reports about them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.operators import clustering as cl
from tripwire.operators import features as feat
from tripwire.plans import end_to_end
from tripwire.plans.inputs import events, window_events


def nearest_rows(rows, centres):
    """Standardised training rows, and the number of the centre nearest to each."""
    x = np.array(rows, dtype=float)
    mean = np.nanmean(x, axis=0)
    std = np.sqrt(np.nanmean((x - mean) ** 2, axis=0))
    z = np.nan_to_num((x - mean) / np.where(std == 0, 1, std))
    c = (np.array(centres) - mean) / np.where(std == 0, 1, std)
    return z, c, ((z[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)


def test_partitions_do_not_change_the_model(spark, tables):
    rows = feat.stats_per_minute(events(spark, tables)).cache()
    few, many = (cl.train_kmeans(rows.repartition(n), feat.FEATURES) for n in (4, 16))
    assert few == many and len(few.centers) == 5


def test_behaviour_report_describes_the_trained_clusters(spark, tables):
    report = sorted(end_to_end.behavior_training_report(spark, tables).collect(), key=lambda r: r.centroid_id)
    rows = feat.stats_per_minute(events(spark, tables)).select(*feat.FEATURES).toPandas().astype(float).to_numpy()
    z, centres, nearest = nearest_rows(rows, [r.centre for r in report])
    assert [r.centroid_id for r in report] == list(range(1, len(report) + 1))
    assert [list(r.centre) for r in report] == sorted(list(r.centre) for r in report)
    for i, r in enumerate(report):
        assert r.feature_rows == (nearest == i).sum() > 0
        assert z[nearest == i].mean(axis=0) == pytest.approx(centres[i], rel=1e-6, abs=1e-9)
        assert r.avg_transactions_per_min == pytest.approx(r.centre[0], abs=0.051)
    assert sum(r.anomaly_rows for r in report) == pytest.approx(0.05 * len(rows), abs=2)


def test_minute_report_names_the_top_player(spark, tables):
    report = {r.centroid_id: r for r in end_to_end.minute_investigation_report(spark, tables).collect()}
    minutes = feat.minute_rollup(window_events(spark, tables), with_price=False).toPandas()
    order = sorted(report)
    _, _, nearest = nearest_rows(minutes[["total_quantity", "unique_players"]].astype(float).to_numpy(),
                                 [[report[i].quantity_centre, report[i].players_centre] for i in order])
    minutes["cluster"] = [order[i] for i in nearest]
    log = window_events(spark, tables).where("player_id is not null and event_timestamp is not null").select(
        "player_id", "quantity", F.date_trunc("minute", "event_timestamp").alias("minute")).toPandas().merge(minutes, on="minute")
    moved = log.groupby(["cluster", "player_id"])["quantity"].sum().reset_index().sort_values(["quantity", "player_id"], ascending=[False, True])
    for cluster, top in moved.groupby("cluster").first().iterrows():
        assert (report[cluster].top_player_id, report[cluster].top_player_quantity) == (top.player_id, top.quantity)
    assert [i for i in order if report[i].is_high_volume] == order[-1:]
    assert sum(r.minutes for r in report.values()) == len(minutes)


def test_end_to_end_jobs_deliver_their_reports(spark, tables):
    top = end_to_end.batch_behavior_detection(spark, tables).collect()
    assert len(top) == 20 and all(r.cluster_feature_rows > 0 and r.banned_players >= 0 for r in top)
    found = end_to_end.minute_cluster_investigation(spark, tables).collect()
    assert 0 < len(found) <= 5 and all(r.davies_bouldin_index > 0 and r.mean_squared_distance > 0 for r in found)
