"""Streaming jobs run over a table folder.

Each job has a checkpoint below the shared folder, processes everything available
and stops. Run again under the same name, it resumes where it stopped; a micro-batch
that is retried replaces its own output, so nothing is lost or counted twice.

Jobs that report closed minutes also close those still open at the end. Set ``close`` to
false if more events of these minutes may follow.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from tripwire.functions.time import utc
from tripwire.operators import lateness, upkeep
from tripwire.plans.inputs import autoencoder, events
from tripwire.session import few_state_parts, job_dir, state_on_disk, use_utc
from tripwire.sources import messages as msg
from tripwire.sources.tables import GAME_EVENTS_SCHEMA
from tripwire.streaming import jobs, sinks, sources
from tripwire.streaming.sources import add_closing_time, event_stream, message_stream, with_closing_times

STATS_SCHEMA = ("item_id bigint, location_id bigint, window_start timestamp, window_end timestamp, "
                "transaction_count bigint, total_quantity bigint, unique_players bigint, avg_price double")
BAN_SCHEMA = "player_id string, item_id bigint, window_start timestamp, actions_per_minute bigint"
BAN_KEYS = ["player_id", "item_id", "window_start"]
RATE_SCHEMA = "player_id string, window_start timestamp, actions_per_minute bigint, item_count bigint"
VERDICT_SCHEMA = ("player_id string, window_start timestamp, apm bigint, volume bigint, "
                  "anomaly_score double, verdict string")
PLAYER_SCHEMA = ("player_id string, minute_window timestamp, apm bigint, volume bigint, anomaly_score double, "
                 "verdict string, last_seen timestamp")
INGESTED_SCHEMA = ("event_id bigint, event_timestamp timestamp, player_id string, item_id bigint, "
                   "location_id bigint, event_type string, quantity bigint, price_per_item double, "
                   "publish_time timestamp, message_id string")


def _run_dir(spark, name, run=None):
    return job_dir(spark, "streams", name, run or uuid.uuid4().hex)


def _upsert(frame: DataFrame, base: str, keys: list[str], schema: str, name: str = "table") -> DataFrame:
    """Run a job whose rows replace older ones with the same keys; return its table."""
    out, merge = os.path.join(base, name), sinks.latest_per(keys)
    sinks.run_to_end(sinks.start(frame, "update", f"{out}-checkpoint", sinks.merging_writer(out, merge, schema)))
    return sinks.read_merged(frame.sparkSession, out, merge, schema)


def _append_closed(events: DataFrame, job, base: str, schema: str, close: bool, name: str = "table") -> DataFrame:
    """Run a job that writes each closed window once; return its table.

    The last windows are closed by moving the watermark past them: it stands one delay behind the
    latest event, which is less than a minute before the end of its window.
    """
    spark, out = events.sparkSession, os.path.join(base, name)
    times = f"{out}-times"
    closed = job(with_closing_times(events, times))
    run = lambda: sinks.run_available(closed, "append", f"{out}-checkpoint", sinks.batch_writer(out))
    reached = run()
    if close and reached is None:
        # Nothing new has arrived; a time that moves nothing shows where the watermark stands.
        add_closing_time(spark, times, utc("1970-01-01"))
        reached = run()
    if close and reached:
        add_closing_time(spark, times, reached + 2 * jobs.DELAY_TIME + jobs.WINDOW)
        run()
    return sinks.read_batches(spark, out, schema).drop("batch")


def stream_stats_per_minute(spark: SparkSession, tables_dir: str, run: str | None = None, close: bool = True) -> DataFrame:
    """Behaviour vectors from the event stream, added to a feature table as their minutes close."""
    use_utc(spark)
    with few_state_parts(spark, sources.WINDOW_PARTS):
        return _append_closed(event_stream(spark, tables_dir), jobs.event_stats, _run_dir(spark, "stats_per_minute", run), STATS_SCHEMA, close)


def watermark_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and behaviour vectors that each watermark delay would lose, to choose the delay of the live jobs."""
    return lateness.watermark_loss(events(spark, tables_dir))


WATERMARK_LOSS_SQL = """
WITH a AS (SELECT ingested_at, max(event_timestamp) AS latest FROM game_events WHERE event_timestamp IS NOT NULL GROUP BY 1),
m AS (SELECT ingested_at, max(latest) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM a),
e AS (SELECT item_id, location_id, date_trunc('minute', event_timestamp) AS minute, seen
      FROM game_events JOIN m USING (ingested_at) WHERE event_timestamp IS NOT NULL),
d AS (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 180, 1440, 2880]) AS delay_minutes),
l AS (SELECT delay_minutes, item_id, location_id, minute, count(*) AS n
      FROM d, e WHERE minute + INTERVAL 1 MINUTE <= seen - to_minutes(delay_minutes) GROUP BY ALL)
SELECT CAST(d.delay_minutes AS INTEGER) AS delay_minutes, CAST(coalesce(sum(n), 0) AS BIGINT) AS late_rows,
       coalesce(sum(n), 0) / nullif((SELECT count(*) FROM e), 0) AS late_share, count(n) AS damaged_groups
FROM d LEFT JOIN l USING (delay_minutes) GROUP BY d.delay_minutes
"""


def stream_ban_list(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Ban alerts raised from the event stream, upserted into the ban table."""
    use_utc(spark)
    with few_state_parts(spark, sources.WINDOW_PARTS):
        return _upsert(jobs.ban_alerts(event_stream(spark, tables_dir)), _run_dir(spark, "ban_list", run), BAN_KEYS, BAN_SCHEMA)


def stream_player_rates(spark: SparkSession, tables_dir: str, run: str | None = None,
                        threshold: int = jobs.BAN_THRESHOLD) -> DataFrame:
    """All-items rate alerts from the event stream, upserted per player and minute."""
    use_utc(spark)
    with few_state_parts(spark, sources.WINDOW_PARTS):
        return _upsert(jobs.player_rate_alerts(event_stream(spark, tables_dir), threshold), _run_dir(spark, "player_rates", run),
                       ["player_id", "window_start"], RATE_SCHEMA)


STREAM_PLAYER_RATES_SQL = """
SELECT player_id, date_trunc('minute', event_timestamp) AS window_start,
       count(*) AS actions_per_minute, count(DISTINCT item_id) AS item_count
FROM game_events
WHERE player_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 2000
"""


def stream_verdicts(spark: SparkSession, tables_dir: str, run: str | None = None, close: bool = True) -> DataFrame:
    """The verdict on every player-minute of the event stream, given when the minute closes."""
    use_utc(spark)
    net = autoencoder(spark, tables_dir)
    with few_state_parts(spark, sources.WINDOW_PARTS):
        return _append_closed(event_stream(spark, tables_dir), lambda ev: jobs.verdicts(ev, net), _run_dir(spark, "verdicts", run),
                              VERDICT_SCHEMA, close)


def watch_players(spark: SparkSession, tables_dir: str, run: str) -> StreamingQuery:
    """Start keeping each player's verdict current as event files arrive, until the query is stopped.

    :func:`read_watched_players` has the table at any time. Started again under the same name, it resumes.
    """
    use_utc(spark)
    net, out = autoencoder(spark, tables_dir), os.path.join(_run_dir(spark, "players", run), "table")
    writer = sinks.merging_writer(out, jobs.busiest_verdicts, PLAYER_SCHEMA, prepare=lambda minutes: jobs.current_verdicts(minutes, net))
    with state_on_disk(spark):
        return sinks.start(jobs.player_minutes(event_stream(spark, tables_dir)), "update", f"{out}-checkpoint", writer)


def read_watched_players(spark: SparkSession, run: str) -> DataFrame:
    """Every player's busiest minute so far and the verdict on it."""
    return sinks.read_merged(spark, os.path.join(_run_dir(spark, "players", run), "table"), jobs.busiest_verdicts, PLAYER_SCHEMA)


def continuous_player_verdicts(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Take in all events that have arrived and return every player's busiest minute and verdict."""
    run = run or uuid.uuid4().hex
    sinks.run_to_end(watch_players(spark, tables_dir, run))
    return read_watched_players(spark, run)


CONTINUOUS_PLAYER_VERDICTS_PEAKS_SQL = """
WITH v AS (SELECT player_id, date_trunc('minute', event_timestamp) AS m, count(*) AS apm, CAST(sum(quantity) AS BIGINT) AS volume
           FROM game_events WHERE player_id IS NOT NULL GROUP BY 1, 2)
SELECT player_id, m AS minute_window, apm, volume, (SELECT max(event_timestamp) FROM game_events e WHERE e.player_id = v.player_id) AS last_seen
FROM v QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY apm DESC, m NULLS LAST) = 1
"""


def landed_events(spark: SparkSession, table: str) -> DataFrame | None:
    """The events stored at ``table``, or nothing before the first batch."""
    try:
        return spark.read.schema(INGESTED_SCHEMA).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_writer(table: str, quarantine: str, unseen=upkeep.new_events):
    """``foreachBatch`` body: quarantine invalid messages, append new valid events.

    Within a batch the first copy of each event wins (earliest publish, then
    smallest message id). ``unseen`` takes the table and the batch's events and
    returns those to add; by default that skips events already in the table,
    so a retried batch or a restart never adds an event twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = msg.parse_messages(batch.drop("attributes")).persist()
        try:
            msg.quarantined(parsed).hint("rebalance").write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))
            firsts = msg.first_copies(parsed)
            landed = landed_events(spark, table)
            if landed is not None:
                firsts = unseen(landed, firsts)
            firsts.write.mode("append").parquet(table)
        finally:
            parsed.unpersist()
    return write


def ingest_event_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Stream queue messages into the event table and read the first copy of each event.

    A copy published earlier may arrive in a later batch. It is added too, and
    reading picks the earliest, so the result does not depend on batches.
    """
    use_utc(spark)
    base = _run_dir(spark, "ingest", run)
    table, quarantine = os.path.join(base, "events"), os.path.join(base, "quarantine")
    sinks.run_to_end(sinks.start(message_stream(spark, tables_dir), "append", os.path.join(base, "checkpoint"),
                                 ingest_writer(table, quarantine, msg.unseen_or_earlier)))
    landed = landed_events(spark, table)
    return spark.createDataFrame([], INGESTED_SCHEMA) if landed is None else msg.earliest_copies(landed)


def stream_message_stats(spark: SparkSession, tables_dir: str, run: str | None = None, close: bool = True) -> DataFrame:
    """Per-minute vectors straight from queue messages; invalid ones go to a quarantine table."""
    use_utc(spark)
    base, messages = _run_dir(spark, "message_stats", run), message_stream(spark, tables_dir)
    quarantine = os.path.join(base, "quarantine")
    sinks.run_to_end(sinks.start(msg.quarantined(msg.parse_messages(messages)), "append", f"{quarantine}-checkpoint",
                                 sinks.batch_writer(quarantine)))
    with few_state_parts(spark, sources.WINDOW_PARTS):
        return _append_closed(jobs.valid_events(messages), jobs.message_stats, base, STATS_SCHEMA, close).drop("window_end")


def live_exploit_alerts(spark: SparkSession, tables_dir: str, run: str | None = None, close: bool = True) -> DataFrame:
    """Queue messages to ban alerts and verdicts, with checkpoints.

    Ingestion lands valid events in the event table; ban alerts and verdicts
    then stream from that table. Returns every alert and verdict, labelled.
    """
    use_utc(spark)
    base = _run_dir(spark, "live", run)
    table, quarantine = os.path.join(base, "events"), os.path.join(base, "quarantine")
    sinks.run_to_end(sinks.start(message_stream(spark, tables_dir), "append", os.path.join(base, "ingest_ckpt"), ingest_writer(table, quarantine)))
    landed = (
        spark.readStream.schema(INGESTED_SCHEMA).parquet(table)
        .select(*[c.name for c in GAME_EVENTS_SCHEMA.fields if c.name != "ingested_at"],
                F.col("publish_time").alias("ingested_at"))
    )
    net = autoencoder(spark, tables_dir)
    bans = _upsert(jobs.ban_alerts(landed), base, BAN_KEYS, BAN_SCHEMA, "bans")
    verdicts = _append_closed(landed, lambda ev: jobs.verdicts(ev, net), base, VERDICT_SCHEMA, close, "verdicts")
    return bans.select(
        F.lit("ban").alias("kind"), "player_id", "window_start",
        F.col("actions_per_minute").alias("apm"), F.lit(None).cast("double").alias("anomaly_score"),
        F.lit("BANNED").alias("verdict"),
    ).unionByName(verdicts.select(
        F.lit("verdict").alias("kind"), "player_id", "window_start", "apm", "anomaly_score", "verdict"))
