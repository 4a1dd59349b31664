"""Streaming reads of the event table and the raw message table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import ts_literal
from tripwire.sources.tables import EVENT_MESSAGES_SCHEMA, GAME_EVENTS_SCHEMA

#: New files are taken in together up to this size. Every micro-batch opens and saves all parts of the
#: state, whatever its rows, so a backlog of many small files must not take as many batches.
BATCH_BYTES = 128 << 20
#: Parts of the state of windows that close, which holds little more than one micro-batch.
WINDOW_PARTS = 24


def table_stream(spark: SparkSession, folder: str, name: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` in ``folder``, a single file or a folder of part files.

    New files of the table are picked up as they land; each micro-batch takes files of up to
    ``BATCH_BYTES`` together, or at most ``files_per_trigger`` files if that is given.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    # Only as a pattern may the path of a stream be a single file.
    return spark.readStream.schema(schema).option(*limit).parquet(f"{folder}/{name}.parque[t]")


def event_stream(spark: SparkSession, folder: str, name: str = "game_events", files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, folder, name, GAME_EVENTS_SCHEMA, files_per_trigger)


def message_stream(spark: SparkSession, folder: str, name: str = "event_messages", files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, folder, name, EVENT_MESSAGES_SCHEMA, files_per_trigger)


def with_closing_times(stream: DataFrame, folder: str) -> DataFrame:
    """``stream`` with the rows that :func:`add_closing_time` puts into ``folder``, marked by ``closing``.

    They move the watermark on and must be left out after it.
    """
    times = stream.sparkSession.readStream.schema("event_timestamp timestamp").parquet(f"{folder}/closin[g]")
    return stream.withColumn("closing", F.lit(False)).unionByName(times.withColumn("closing", F.lit(True)), allowMissingColumns=True)


def add_closing_time(spark: SparkSession, folder: str, time: datetime) -> None:
    """Let the watermark of a stream with closing times pass ``time``, less its delay."""
    row = spark.range(1).select(ts_literal(time).alias("event_timestamp"))
    row.coalesce(1).write.mode("append").parquet(f"{folder}/closing")
