"""Table upkeep jobs: de-duplication, merges, incremental refresh, quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripwire.operators import upkeep
from tripwire.operators.features import stats_per_minute
from tripwire.plans.inputs import events
from tripwire.session import job_dir, lineage_cut, use_utc
from tripwire.sources import messages as msg
from tripwire.sources import sinks
from tripwire.sources.tables import read_table

REFRESH_CUTOFF = "2026-03-12 00:00:00"


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the event table with one row per event_id (first arrival) and read it back."""
    return sinks.replace_table(upkeep.dedupe_events(events(spark, tables_dir)), job_dir(spark, "tables", "game_events_deduped"))


DEDUPE_EVENTS_SQL = """
SELECT event_id, event_timestamp, player_id, item_id, location_id, event_type, quantity, price_per_item, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, event_timestamp NULLS FIRST,
        player_id NULLS FIRST, item_id NULLS FIRST, location_id NULLS FIRST, event_type NULLS FIRST,
        quantity NULLS FIRST, price_per_item NULLS FIRST) AS rn FROM game_events)
WHERE rn = 1
"""


def valid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return msg.parse_messages(read_table(spark, tables_dir, "event_messages"))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every invalid message, whole and with a reason, and read them back."""
    return sinks.replace_table(msg.quarantined(valid_messages(spark, tables_dir)), job_dir(spark, "tables", "quarantine"))


def merge_events(spark: SparkSession, target_path: str, source: DataFrame) -> None:
    """Append the source events that the newest version of the table at ``target_path`` lacks.

    The anti join on ``event_id`` makes the merge idempotent, so a run that
    is repeated after a failure or restart adds nothing twice.
    """
    version = sinks.newest_version(spark, target_path)
    target = spark.read.parquet(version)
    added = upkeep.new_events(target, source).select(*[c for c in upkeep.EVENT_COLUMNS])
    added.write.mode("append").parquet(version)


def merge_events_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the event table, merge the message stream's valid events into the copy, and read it."""
    path = job_dir(spark, "tables", "game_events_merged")
    sinks.replace_table(events(spark, tables_dir), path)
    firsts = msg.first_copies(valid_messages(spark, tables_dir))
    source = firsts.withColumnRenamed("publish_time", "ingested_at").drop("message_id")
    merge_events(spark, path, source)
    return sinks.read_newest(spark, path)


def store_events_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the event log divided by the UTC day on which events happened, and read it back.

    Every row is kept as it is; those without a time have a part of their own. A filter
    on ``event_date`` then reads only the files of those days.
    """
    days = upkeep.with_day(events(spark, tables_dir), "event_timestamp")
    return sinks.replace_table(days, job_dir(spark, "tables", "events_by_day"), partition_by="event_date")


STORE_EVENTS_BY_DAY_SQL = "SELECT *, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date FROM game_events"


def refresh_features(log: DataFrame, arrived: DataFrame, path: str, schema: StructType) -> None:
    """Bring the feature table at ``path``, stored by day, up to date with newly ``arrived`` events of ``log``.

    Only days on which arrived events happened are read and replaced, in the log and in the feature table.
    """
    touched = upkeep.days_of(arrived)
    stored = upkeep.on_days(sinks.read_newest(log.sparkSession, path, schema), touched).drop("event_date")
    refreshed = upkeep.refreshed_features(stored, upkeep.on_days(log, touched), arrived)
    sinks.replace_partitions(lineage_cut(upkeep.with_day(refreshed, "minute_window")), path, "event_date")


def refresh_features_incremental(spark: SparkSession, tables_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Build features from rows ingested before ``cutoff``, then apply the later rows."""
    log = store_events_by_day(spark, tables_dir)
    path = job_dir(spark, "tables", "features_by_day", uuid.uuid4().hex)
    base = upkeep.with_day(stats_per_minute(upkeep.arrived_before(log, cutoff)), "minute_window")
    sinks.replace_table(base, path, partition_by="event_date")
    refresh_features(log, upkeep.arrived_since(log, cutoff), path, base.schema)
    return sinks.read_newest(spark, path, base.schema).drop("event_date")
