"""Incremental feature refresh equals a full rebuild over all rows."""

import os

from tests.helpers import canonical, events_frame
from tripwire.operators import features as feat
from tripwire.operators import upkeep
from tripwire.plans import upkeep as upkeep_jobs
from tripwire.plans.inputs import events


def _rebuild(events_df):
    return canonical(feat.stats_per_minute(events_df).toPandas())


def test_refresh_with_late_null_and_new_minute_rows(spark):
    # Made-up events: (event_id, time, player, item, location, type, quantity, price, ingested_at).
    early = [
        (1, "2026-03-20 10:00:05", "a", 1, 1, "pickup", 2, 10.0, "2026-03-20 10:00:06"),
        (2, "2026-03-20 10:00:09", "b", 1, 1, "pickup", 3, 20.0, "2026-03-20 10:00:10"),
        (3, "2026-03-20 10:05:00", "a", 2, 1, "drop", 1, None, "2026-03-20 10:05:01"),
        (4, None, "c", 2, 1, "drop", 1, 5.0, "2026-03-20 10:06:00"),
        (5, "2026-03-20 09:00:00", "d", 9, 9, "drop", 7, 1.0, "2026-03-20 09:00:01"),
    ]
    late = [
        (6, "2026-03-20 10:00:30", "c", 1, 1, "pickup", 4, 30.0, "2026-03-20 11:00:00"),
        (7, "2026-03-20 10:07:00", "a", 2, 1, "drop", None, 2.0, "2026-03-20 11:00:01"),
        (8, None, "e", 2, 1, "drop", 1, 1.0, "2026-03-20 11:00:02"),
        (9, "2026-03-20 10:00:40", None, None, 1, "drop", 1, 1.0, "2026-03-20 11:00:03"),
        (2, "2026-03-20 10:00:09", "b", 1, 1, "pickup", 3, 20.0, "2026-03-20 11:00:04"),
    ]
    all_rows = events_frame(spark, early + late)
    cutoff = "2026-03-20 11:00:00"
    stored = feat.stats_per_minute(upkeep.arrived_before(all_rows, cutoff))
    refreshed = upkeep.refreshed_features(stored, all_rows, upkeep.arrived_since(all_rows, cutoff))
    assert canonical(refreshed.toPandas()).equals(_rebuild(all_rows))


def test_refresh_with_no_new_rows_keeps_the_table(spark):
    rows = [(1, "2026-03-20 10:00:05", "a", 1, 1, "pickup", 2, 10.0, "2026-03-20 10:00:06")]
    all_rows = events_frame(spark, rows)
    stored = feat.stats_per_minute(all_rows)
    refreshed = upkeep.refreshed_features(stored, all_rows, upkeep.arrived_since(all_rows, "2026-03-21 00:00:00"))
    assert canonical(refreshed.toPandas()).equals(_rebuild(all_rows))


def test_refresh_job_equals_rebuild_on_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = upkeep_jobs.refresh_features_incremental(spark, folder)
    assert canonical(got.toPandas()).equals(_rebuild(events(spark, folder)))


def test_new_events_adds_only_unseen_ids(spark):
    target = spark.createDataFrame([(1,), (5,), (9,), (None,)], "event_id bigint")
    source = spark.createDataFrame([(5, "again"), (6, "new"), (None, "no id"), (20, "new")], "event_id bigint, tag string")
    got = [(r.event_id, r.tag) for r in upkeep.new_events(target, source).collect()]
    assert len(got) == 3
    assert set(got) == {(6, "new"), (None, "no id"), (20, "new")}
    empty = source.where("false")
    assert upkeep.new_events(target, empty).count() == 0
    only_null = source.where("event_id IS NULL")
    assert upkeep.new_events(target, only_null).count() == 1


def test_known_ids_do_not_pass_through_the_driver(spark):
    """However few the target holds at first, they grow with every source."""
    ids = spark.range(5).toDF("event_id")
    plan = upkeep.new_events(ids, ids.where("event_id > 2"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_bounded_cluster_events_equal_unbounded(spark):
    from tripwire.operators import profiling as prof

    # Made-up events around three member minutes, with NULL times and far-away minutes.
    rows = [
        (1, "2026-03-20 09:59:59", "a", 1, 1, "pickup", 1, 1.0),
        (2, "2026-03-20 10:00:00", "a", 1, 1, "pickup", 2, 1.0),
        (3, "2026-03-20 10:00:59", "b", 1, 1, "pickup", 3, 1.0),
        (4, "2026-03-20 10:01:00", "b", 2, 1, "drop", 4, 1.0),
        (5, "2026-03-20 10:03:30", "c", 2, 1, "drop", 5, 1.0),
        (6, "2026-03-20 10:05:00", "c", 2, 1, "drop", 6, 1.0),
        (7, "2026-03-20 10:05:59", "d", 2, 1, "drop", 7, 1.0),
        (8, "2026-03-20 10:06:00", "d", 2, 1, "drop", 8, 1.0),
        (9, None, "e", 2, 1, "drop", 9, 1.0),
        (10, "2026-03-21 10:00:00", "f", 2, 1, "drop", 10, 1.0),
    ]
    ev = events_frame(spark, rows)
    members = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP'2026-03-20 10:00:00', 3), (TIMESTAMP'2026-03-20 10:05:00', 3), "
        "(CAST(NULL AS TIMESTAMP), 3) AS t(event_minute, centroid_id)")
    plain = sorted(r.event_id for r in prof.cluster_events(ev, members).collect())
    bounded = sorted(r.event_id for r in prof.cluster_events(ev, members, bounded=True).collect())
    assert plain == bounded == [2, 3, 6, 7]
    none = members.where("false")
    assert prof.cluster_events(ev, none, bounded=True).count() == 0
