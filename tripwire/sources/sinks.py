"""Stored tables that can be replaced while they are being read.

A table is a folder with one subfolder per version, and is read at its newest complete
version. A write that fails leaves the table as it was, and results that were read
from an older version stay readable. Old versions are kept; remove them once no job reads them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Subfolders of ``path`` whose write was finished, in order of their names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    done = spark._jvm.org.apache.hadoop.fs.Path
    found = [f.getPath() for f in files.listStatus(folder) if f.isDirectory()]
    return sorted(f.toString() for f in found if files.exists(done(f, "_SUCCESS")))


def new_version(path: str) -> str:
    return f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, path: str) -> str:
    versions = complete_folders(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table is stored at {path}")
    return versions[-1]


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and read that version back.

    Rows are dealt by ``partition_by`` before the write, large values over several files.
    """
    version = new_version(path)
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace those values of ``partition_by`` that ``df`` has in the newest version at ``path``; all others stay.

    Spark writes the new files first and swaps each value's folder when all are complete.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(newest_version(df.sparkSession, path)))


def read_newest(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version of the table at ``path``; give ``schema`` if it may have no rows."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(newest_version(spark, path))


def replace_text(lines: DataFrame, path: str) -> DataFrame:
    """As :func:`replace_table`, with a single text column stored as lines."""
    version = new_version(path)
    lines.write.text(version)
    return lines.sparkSession.read.text(version).select(F.col("value").alias(lines.columns[0]))


def replace_view(df: DataFrame, path: str, name: str) -> DataFrame:
    """Store ``df`` at ``path`` and let later jobs read it as ``name``."""
    replace_table(df, path).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def save_as_table(spark: SparkSession, df: DataFrame, namespace: str, table: str, location: str) -> DataFrame:
    """Create ``namespace`` if missing, point ``namespace.table`` to a new version of its data, and read it."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    version = new_version(f"{location}/{table}-versions")
    df.write.parquet(version)
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
    spark.sql(f"CREATE TABLE `{namespace}`.`{table}` USING parquet LOCATION '{version}'")
    return spark.read.parquet(version)
