"""Running totals over a whole table in order, computed in parts.

A window over a whole table would pull it into one task. Here the table is
divided into ranges of the order, each range is summed up, and what the ranges
before it came to is added to the running total within each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.session import lineage_cut


def running_sum(df: DataFrame, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over each row and all rows before it in ``order``."""
    ranges, before = _ranges(df, order, value, F.sum)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce("_before", F.lit(0)) + F.coalesce(F.sum("_value").over(within), F.lit(0))
    return ranges.join(before, "_range").withColumn(name, total).drop("_range", "_value", "_before")


def largest_before(df: DataFrame, order: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` of all rows with a smaller ``order``, a whole number; null if there are none."""
    ranges, before = _ranges(df.withColumn("_order", order), [F.col("_order")], value, F.max)
    within = Window.partitionBy("_range").orderBy("_order").rangeBetween(Window.unboundedPreceding, -1)
    largest = F.greatest("_before", F.max("_value").over(within))
    return ranges.join(before, "_range").withColumn(name, largest).drop("_range", "_value", "_before", "_order")


def _ranges(df, order, value, total) -> tuple[DataFrame, DataFrame]:
    """``df`` by range, and for each range what all earlier ones come to."""
    ranges = lineage_cut(
        df.withColumn("_value", value).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shuffle partition, however large the table is.
    sums = ranges.groupBy("_range").agg(total("_value").alias("_sum"))
    return ranges, F.broadcast(sums.select("_range", total("_sum").over(earlier).alias("_before")))
