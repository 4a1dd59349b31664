"""Declared schemas are enforced when reading."""

import pytest

from tripwire.sources import tables as tbl


def test_scan_reads_declared_schema(spark, tables):
    assert tbl.scan_events(spark, tables).schema == tbl.GAME_EVENTS_SCHEMA


def test_missing_column_fails(spark, tmp_path):
    path = str(tmp_path / "bad.parquet")
    spark.range(3).withColumnRenamed("id", "event_id").write.parquet(path)
    with pytest.raises(tbl.SchemaMismatch):
        tbl.read_declared(spark, path, tbl.GAME_EVENTS_SCHEMA)
