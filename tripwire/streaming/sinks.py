"""Micro-batch sinks that write every batch once, and how their tables are read.

Each micro-batch has a folder of its own, which a batch that Spark runs again after a
failure replaces. A table whose rows replace each other is put together on reading. So that
this doesn't take longer with every batch, all batches so far are merged into one folder from time to time.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from tripwire.functions.time import utc
from tripwire.sources.sinks import complete_folders

Merge = Callable[[DataFrame], DataFrame]
#: After this many micro-batches, their rows are merged.
MERGE_EVERY = 20


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
    return write


def merging_writer(path: str, merge: Merge, schema: str, every: int = MERGE_EVERY, prepare: Merge = lambda batch: batch):
    """As :func:`batch_writer`, with the rows of ``prepare``, and all rows so far merged after ``every`` batches."""
    write_batch = batch_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(batch), batch_id)
        if batch_id % every == every - 1:
            rows = read_merged(batch.sparkSession, path, merge, schema)
            rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}-merged/{batch_id:012d}")
    return write


def _number(folder: str) -> int:
    return int(folder.rpartition("/")[2].removeprefix("batch="))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row written by the sinks above, with its ``batch`` number; merged rows have that of the last batch in them."""
    merged = complete_folders(spark, f"{path}-merged")[-1:]
    through = _number(merged[0]) if merged else -1
    later = [f for f in complete_folders(spark, path) if _number(f) > through]
    read = spark.read.schema(f"{schema}, batch int")
    rows = read.option("basePath", path).parquet(*later) if later else spark.createDataFrame([], f"{schema}, batch int")
    return rows.unionByName(read.parquet(*merged)) if merged else rows


def read_merged(spark: SparkSession, path: str, merge: Merge, schema: str) -> DataFrame:
    """The table as it is after the last batch."""
    return merge(read_batches(spark, path, schema)).drop("batch")


def latest_per(keys: Sequence[str]) -> Merge:
    """Merges rows by keeping the one of the latest batch for each of ``keys``."""
    def merge(rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c != "batch" and c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
        return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
    return merge


def start(frame: DataFrame, mode: str, checkpoint: str, writer) -> StreamingQuery:
    """Start a job that takes in new files until it is stopped, and resumes from ``checkpoint``."""
    return (frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer).start())


def run_to_end(query: StreamingQuery) -> None:
    """Let a job process everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_available(frame: DataFrame, mode: str, checkpoint: str, writer) -> datetime | None:
    """Process everything available, and what the watermark closes by that; return where the watermark stands.

    Nothing is returned if there was nothing to process.
    """
    query = (frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    reached = query.lastProgress.eventTime.get("watermark") if query.lastProgress else None
    return utc(datetime.fromisoformat(reached)) if reached else None
