"""Stored tables: replacement, parts by day, and columns as stored."""

import glob

import pytest
from pyspark.sql import functions as F

from tests.helpers import canonical, events_frame
from tripwire.operators import upkeep
from tripwire.operators.features import stats_per_minute
from tripwire.plans import upkeep as upkeep_jobs
from tripwire.sources import sinks


def test_a_failed_write_leaves_the_table_and_its_readers(spark, tmp_path):
    path = str(tmp_path / "t")
    first = sinks.replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="made to fail"):
        sinks.replace_table(spark.range(9).withColumn("x", F.raise_error(F.lit("made to fail"))), path)
    assert sinks.read_newest(spark, path).count() == 5
    sinks.replace_table(spark.range(7), path)
    assert (first.count(), sinks.read_newest(spark, path).count()) == (5, 7)
    with pytest.raises(FileNotFoundError):
        sinks.read_newest(spark, str(tmp_path / "none"))


def test_refresh_touches_only_days_with_new_events(spark, tmp_path):
    rows = [(i, f"2026-03-{20 + i % 4} 10:00:0{i}", "a", 1, 1, "loot", 2, 1.0, f"2026-03-{20 + i % 4} 11:00:00") for i in range(8)]
    late = [(9, "2026-03-21 10:00:30", "b", 1, 1, "loot", 4, 3.0, "2026-03-25 00:00:00"), (10, None, "b", 1, 1, "loot", 4, 3.0, "2026-03-25 00:00:00")]
    log = upkeep.with_day(events_frame(spark, rows + late), "event_timestamp")
    base = upkeep.with_day(stats_per_minute(upkeep.arrived_before(log, "2026-03-24")), "minute_window")
    path = str(tmp_path / "features")
    sinks.replace_table(base, path, partition_by="event_date")
    files = lambda: {f for f in glob.glob(f"{path}/*/*/*.parquet") if "2026-03-21" not in f and "DEFAULT" not in f}
    before = files()
    for _ in range(2):
        upkeep_jobs.refresh_features(log, upkeep.arrived_since(log, "2026-03-24"), path, base.schema)
        got = sinks.read_newest(spark, path, base.schema).drop("event_date")
        assert canonical(got.toPandas()).equals(canonical(stats_per_minute(log).toPandas()))
        assert files() == before and len(before) == 3


def test_filters_on_days_skip_other_files(spark, tables):
    stored = upkeep_jobs.store_events_by_day(spark, tables)
    one = stored.where("event_date = '2026-03-05'")
    assert 0 < len(one.inputFiles()) <= len(stored.inputFiles())
    assert "PartitionFilters: [isnotnull(event_date" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == stored.where("to_date(event_timestamp) = '2026-03-05'").count() > 0
