"""Behaviour vectors and rules on hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from tests.helpers import events_frame, ts
from tripwire.operators import features as feat


def test_minute_boundaries_nulls_and_repeats(spark):
    df = events_frame(spark, [
        (1, "2026-03-02 00:00:59.999999", "a", 1, 1, "loot", 5, 1.0),
        (2, "2026-03-02 00:01:00", "a", 1, 1, "loot", 5, 3.0),
        (3, "2026-03-02 00:01:10", "a", 1, 1, "loot", 5, 3.0),
        (3, "2026-03-02 00:01:10", "a", 1, 1, "loot", 5, 3.0),
        (4, "2026-03-02 00:01:20", None, 1, 1, "loot", None, None),
        (5, None, "b", None, 1, "loot", 1, None),
    ])
    out = {(r.item_id, r.minute_window): r for r in feat.stats_per_minute(df).collect()}
    first = out[(1, ts("2026-03-02 00:00:00").replace(tzinfo=None))]
    assert first.transaction_count == 1
    second = out[(1, ts("2026-03-02 00:01:00").replace(tzinfo=None))]
    assert second.transaction_count == 4          # repeats counted again
    assert second.unique_players == 1             # the NULL player is not a player
    assert second.total_quantity == 15
    assert abs(second.avg_price - 3.0) < 1e-12
    assert out[(None, None)].transaction_count == 1  # NULL keys form their own group
    assert sum(r.transaction_count for r in out.values()) == 6


def test_unweighted_price_and_all_null_prices(spark):
    df = events_frame(spark, [
        (1, "2026-03-02 00:00:01", "a", 1, 1, "market_buy", 100, 1.0),
        (2, "2026-03-02 00:00:02", "b", 1, 1, "market_buy", 1, 3.0),
        (3, "2026-03-02 00:05:00", "a", 2, 1, "loot", 1, None),
    ])
    rows = {r.item_id: r for r in feat.stats_per_minute(df).collect()}
    assert rows[1].avg_price == 2.0
    assert rows[2].avg_price is None
    vec = {r.minute_window.minute: r for r in feat.player_minute_vectors(df).collect() if r.player_id == "a"}
    assert vec[5].avg_price == 0.0


def test_peak_minute_ties_go_to_earliest(spark):
    rows = [(i, "2026-03-02 00:02:05", "p", 1, 1, "loot", 1, None) for i in range(3)]
    rows += [(10 + i, "2026-03-02 00:01:05", "p", 1, 1, "loot", 1, None) for i in range(3)]
    rows += [(20 + i, None, "p", 1, 1, "loot", 1, None) for i in range(3)]
    rows += [(30, "2026-03-02 00:03:05", "q", 1, 1, "loot", 1, None)]
    df = events_frame(spark, rows)
    peaks = {r.player_id: r for r in feat.peak_minute_per_player(feat.player_minute_vectors(df)).collect()}
    assert peaks["p"].minute_window.minute == 1 and peaks["p"].transaction_count == 3
    assert peaks["q"].transaction_count == 1


def test_player_lookup_is_exact_and_safe(spark):
    df = events_frame(spark, [
        (1, "2026-03-02 00:00:01", "o'brien", 1, 1, "loot", 1, None),
        (2, "2026-03-02 00:00:02", " o'brien", 1, 1, "loot", 1, None),
    ])
    assert feat.player_stats(df, "o'brien").first().transaction_count == 1
    assert feat.player_stats(df, "nobody").count() == 0


def test_training_history_cutoff_keeps_minutes_whole(spark):
    df = events_frame(spark, [
        (1, "2026-03-14 23:58:30", "a", 1, 1, "loot", 1, None),
        (2, "2026-03-14 23:59:59", "a", 1, 1, "loot", 1, None),
        (3, "2026-03-15 00:00:00", "a", 1, 1, "loot", 1, None),
    ])
    hist = feat.history_features(df, "2026-03-16 00:00:00").collect()
    assert sorted(r.minute_window.minute for r in hist) == [58, 59]
    assert all(r.avg_price == 0 for r in hist)
    mid = feat.history_features(df, "2026-03-15 23:59:30").collect()
    assert sorted(r.minute_window.minute for r in mid) == [58, 59]
