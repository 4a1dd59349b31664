"""Bounded stream replays agree with the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import canonical
from tripwire.operators import features as feat
from tripwire.plans import streams
from tripwire.plans.inputs import events


def test_stream_stats_equal_batch_on_a_single_batch_replay(spark, tables):
    got = streams.stream_stats_per_minute(spark, tables).drop("window_end").withColumnRenamed("window_start", "minute_window")
    batch = feat.stats_per_minute(events(spark, tables)).where("minute_window IS NOT NULL")
    a = canonical(got.select(*batch.columns).toPandas())
    b = canonical(batch.toPandas())
    assert a.equals(b)


def test_ingest_resumes_without_repeats(spark, tables):
    first = streams.ingest_event_stream(spark, tables, run="resume-check")
    n = first.count()
    again = streams.ingest_event_stream(spark, tables, run="resume-check")
    assert again.count() == n
    assert again.select("event_id").distinct().count() == n


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_message_stats_equal_batch(spark, folder_name):
    from tripwire.plans import upkeep as upkeep_jobs
    from tripwire.sources import messages as msg

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = streams.stream_message_stats(spark, folder).toPandas()
    firsts = msg.first_copies(upkeep_jobs.valid_messages(spark, folder))
    batch = feat.stats_per_minute(firsts).withColumnRenamed("minute_window", "window_start").toPandas()
    keys = ["item_id", "location_id", "window_start"]
    assert not got.duplicated(keys).any()
    joined = got.merge(batch, on=keys, how="left", suffixes=("", "_b"), indicator=True)
    assert (joined["_merge"] == "both").all()
    prices = joined[["avg_price", "avg_price_b"]].astype(float)
    assert (prices["avg_price"].isna() == prices["avg_price_b"].isna()).all()
    assert ((prices["avg_price"] - prices["avg_price_b"]).abs().fillna(0) <= 1e-9 * prices["avg_price_b"].abs().fillna(0) + 1e-9).all()
    for c in ["transaction_count", "total_quantity", "unique_players"]:
        assert (joined[c].fillna(-1) == joined[f"{c}_b"].fillna(-1)).all()
    assert len(got) == len(batch) > 0


def test_every_player_minute_gets_a_verdict(spark, tables):
    """Also those of the last minutes, which no later event closes."""
    got = streams.stream_verdicts(spark, tables)
    keys = ["player_id", "window_start"]
    batch = events(spark, tables).where("player_id is not null and event_timestamp is not null").select(
        "player_id", F.date_trunc("minute", "event_timestamp").alias("window_start")).distinct()
    assert got.count() == batch.count() == got.join(batch, keys, "left_semi").count()


def test_folder_tables_and_late_files_are_streamed(spark, tables, tmp_path):
    from tripwire.streaming.sinks import batch_writer
    from tripwire.streaming.sources import event_stream

    whole, folder, out = events(spark, tables), tmp_path / "tables", str(tmp_path / "out")
    parts = ["event_id % 3 > 0", "event_id % 3 = 0 or event_id is null"]
    for part in parts:
        whole.where(part).repartition(2).write.mode("append").parquet(str(folder / "game_events.parquet"))
        query = (event_stream(spark, str(folder), files_per_trigger=3).writeStream.foreachBatch(batch_writer(out))
                 .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
    assert spark.read.parquet(out).count() == whole.count()


def test_earliest_copy_wins_across_batches(spark, tmp_path):
    """Two copies of one event (made up for the test), the later one landing first."""
    from datetime import datetime

    from tripwire.sources.tables import EVENT_MESSAGES_SCHEMA

    payload = ('{"event_id":1,"event_timestamp":"2026-03-16T10:00:01Z","player_id":"p","item_id":2,'
               '"location_id":3,"event_type":"loot","quantity":4}')
    path = str(tmp_path / "event_messages.parquet")
    for hour, message_id in ((12, "7"), (10, "8")):
        row = (message_id, datetime(2026, 3, 16, hour), 1, (None, "2", None), payload)
        spark.createDataFrame([row], EVENT_MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        got = streams.ingest_event_stream(spark, str(tmp_path), run="copies").collect()
    assert [r.message_id for r in got] == ["8"]


def _land(frame, folder, parts):
    """Add the rows to the event table as files of their own, one per condition, in order."""
    for part in parts:
        frame.where(part).coalesce(1).write.mode("append").parquet(str(folder / "game_events.parquet"))


def _with_models(tables, folder):
    import shutil

    folder.mkdir()
    shutil.copyfile(f"{tables}/autoencoder_weights.parquet", folder / "autoencoder_weights.parquet")
    return folder


def test_closed_minutes_are_written_once_across_restarts(spark, tables, tmp_path):
    """Events arrive in order in three files, with a stop after each; only the last run closes what is still open."""
    folder = _with_models(tables, tmp_path / "tables")
    log = events(spark, tables).where("event_timestamp is not null and player_id is not null")
    days = ["event_timestamp < '2026-03-06'", "event_timestamp >= '2026-03-06' and event_timestamp < '2026-03-11'", "event_timestamp >= '2026-03-11'"]
    for i, day in enumerate(days):
        _land(log, folder, [day])
        last = i == len(days) - 1
        if last:
            # The last file is taken in first, and the minutes it leaves open are closed by a run without new events.
            streams.stream_verdicts(spark, str(folder), run="parts", close=False)
        stats = streams.stream_stats_per_minute(spark, str(folder), run="parts", close=last)
        verdicts = streams.stream_verdicts(spark, str(folder), run="parts", close=last)
        if not last:
            assert 0 < stats.count() < feat.stats_per_minute(log.where(" or ".join(f"({d})" for d in days[:i + 1]))).count()
    batch = feat.stats_per_minute(log)
    got = stats.drop("window_end").withColumnRenamed("window_start", "minute_window").select(*batch.columns)
    assert canonical(got.toPandas()).equals(canonical(batch.toPandas()))
    keys = ["player_id", "window_start"]
    assert verdicts.count() == verdicts.select(*keys).distinct().count() == feat.player_minute_vectors(log).count()


def test_watched_players_do_not_depend_on_arrival(spark, tables, tmp_path, monkeypatch):
    """Late and repeated rows count, whatever the order of files, stops and merges."""
    from tripwire.plans import autoencoder
    from tripwire.streaming import sinks

    log = events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    folder = _with_models(tables, tmp_path / "tables")
    monkeypatch.setattr(sinks.merging_writer, "__defaults__", (2, *sinks.merging_writer.__defaults__[1:]))
    parts = [f"pmod(hash(event_id, ingested_at), 5) = {i}" for i in (3, 1, 4, 0, 2)]
    for some in (parts[:3], parts[3:4], [], parts[4:]):
        _land(log, folder, some)
        got = streams.continuous_player_verdicts(spark, str(folder), run="players")
    _land(log, tmp_path / "whole", ["true"])
    log.sparkSession.read.parquet(f"{tables}/autoencoder_weights.parquet").write.parquet(str(tmp_path / "whole" / "autoencoder_weights.parquet"))
    expected = autoencoder.player_verdicts(spark, str(tmp_path / "whole")).join(
        log.groupBy("player_id").agg(F.max("event_timestamp").alias("last_seen")), "player_id")
    assert canonical(got.toPandas()).equals(canonical(expected.select(got.columns).toPandas()))
    assert got.count() > 50


def test_watching_goes_on_while_files_arrive(spark, tables, tmp_path):
    folder = _with_models(tables, tmp_path / "tables")
    log = events(spark, tables)
    _land(log, folder, ["event_id % 2 = 0"])
    query = streams.watch_players(spark, str(folder), "running")
    try:
        query.processAllAvailable()
        before = streams.read_watched_players(spark, "running").agg(F.sum("apm")).first()[0]
        _land(log, folder, ["event_id % 2 = 1"])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert streams.read_watched_players(spark, "running").agg(F.sum("apm")).first()[0] > before


@pytest.fixture(scope="module")
def backlog(spark, tables, tmp_path_factory):
    """Events and messages that have piled up in four small files each."""
    folder = _with_models(tables, tmp_path_factory.mktemp("backlog") / "tables")
    for name in ("game_events", "event_messages"):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        for part in rows.randomSplit([1.0] * 4, seed=1):
            part.coalesce(1).write.mode("append").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _batches(spark, run):
    """How many micro-batches each stream of a run took to read its table."""
    import glob

    from tripwire.session import job_dir

    logs = glob.glob(job_dir(spark, "streams", "*", run, "**", "sources", "0"), recursive=True)
    return [len(glob.glob(f"{log}/[0-9]*")) for log in logs]


@pytest.mark.parametrize("job", ["continuous_player_verdicts", "stream_verdicts", "stream_message_stats", "stream_stats_per_minute", "stream_ban_list", "stream_player_rates", "live_exploit_alerts", "ingest_event_stream"])
def test_a_backlog_of_small_files_takes_one_batch(spark, backlog, job):
    assert getattr(streams, job)(spark, backlog, run=f"backlog-{job}").count() >= 0
    assert set(_batches(spark, f"backlog-{job}")) == {1}


def test_batches_are_bounded_by_the_size_of_files(spark, backlog, monkeypatch):
    from tripwire.streaming import sources

    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    got = streams.ingest_event_stream(spark, backlog, run="bounded")
    assert _batches(spark, "bounded") == [4]
    assert got.count() == streams.ingest_event_stream(spark, backlog, run="unbounded").count() > 0


@pytest.mark.parametrize("job", ["stream_ban_list", "stream_player_rates", "stream_verdicts", "stream_stats_per_minute", "stream_message_stats"])
def test_state_of_closing_windows_has_few_parts(spark, backlog, monkeypatch, job):
    """However many parts the session deals other rows to."""
    import glob

    from tripwire.session import job_dir
    from tripwire.streaming import sources

    monkeypatch.setattr(sources, "WINDOW_PARTS", 2, raising=False)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    getattr(streams, job)(spark, backlog, run=f"parts-{job}")
    parts = glob.glob(job_dir(spark, "streams", "*", f"parts-{job}", "*", "state", "0", "[0-9]*"))
    assert len(parts) == 2 < int(before) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_watched_players_are_kept_on_disk(spark, backlog):
    """Also in a session that names no place for streaming state."""
    from tripwire.session import STREAMING_STATE_DEFAULTS, job_dir

    plain = spark.newSession()
    streams.continuous_player_verdicts(plain, backlog, run="on-disk")
    with open(job_dir(plain, "streams", "players", "on-disk", "table-checkpoint", "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert all(plain.conf.get(key, None) is None for key in STREAMING_STATE_DEFAULTS)
