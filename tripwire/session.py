"""Session settings and the shared working folder used by jobs that write."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
# Streaming state defaults, applied only where the session has no value yet.
STREAMING_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tripwire",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or fetch) a session configured the way the jobs expect.

    All event times are UTC instants, so the session time zone is pinned to
    UTC. AQE is on so that small join sides are broadcast from measured sizes
    and skewed shuffle partitions are split at run time. Streaming state
    (open windows, de-duplication ids) lives in RocksDB on executor disk
    with changelog checkpoints, not on the JVM heap, so it can grow with a
    large stream; an explicitly configured provider is left alone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Lineage cuts written by this run are deleted once no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in STREAMING_STATE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on executor disk, unless the session names a provider.

    For state that grows for as long as the stream runs, which would fill the heap.
    """
    added = [key for key in STREAMING_STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, STREAMING_STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


@contextmanager
def few_state_parts(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started within keep their state in at most ``most`` parts; those that resume keep the parts they have.

    Every micro-batch runs a task for each part and each step with state. For micro-batches of bounded
    size, parts that grow in number with the input would make these tasks grow by its square.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def use_utc(spark: SparkSession) -> None:
    """Minutes and their text form are defined in UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, as named by ``spark.checkpoint.dir``.

    Jobs put their written tables, streaming checkpoints and lineage cuts
    under it. On a cluster the setting must be present. In local mode (tests,
    a laptop) an unset value is filled with a fresh folder of this run.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if configured.startswith("file:"):
            configured = configured[len("file:"):]
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write tables or checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="tripwire-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``job_dir(spark, 'tables', 'ban_list')``."""
    return os.path.join(shared_dir(spark), *parts)


def lineage_cut(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared folder with ``checkpoint()`` and read it back.

    The result no longer depends on its inputs' lineage, so a lost executor
    costs a re-read of the written files rather than a recomputation.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(df.sparkSession), "lineage"))
    return df.checkpoint(eager=True)
