"""Groups of any size and number: joining rows with a summary of their group, and exact medians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.operators.running import running_sum

#: A group is large if it has more than one in this many of all rows, so there are never more large groups than this.
LARGE = 10_000
#: Groups of up to this many rows are never large: any task can hold them.
SMALL_ROWS = 1_000


def with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``groups``: one row for each ``key``, with its number of rows as ``n``.

    A shuffled join brings all rows of a key to one task. Rows of large groups are therefore joined
    where they are, with the few large groups sent to every task. Both inputs are read
    twice and should be stored. Rows with a null key match no group.
    """
    total, largest = groups.agg(F.sum("n"), F.max("n")).first()
    most = max(SMALL_ROWS, (total or 0) / LARGE)
    if not total or largest <= most:
        return rows.join(groups, key, "left")
    large, small = F.broadcast(groups.where(F.col("n") > most)), groups.where(F.col("n") <= most)
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(small, key, "left"))


def group_medians(df: DataFrame, value: str, key: str, name: str) -> DataFrame:
    """The exact median of the non-null ``value`` of each non-null ``key``.

    Different values are numbered in the order of key and value over the whole table, so neither a
    large group nor a large number of groups ends up in one task or on the driver.
    """
    counts = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_times"))
    numbered = running_sum(counts, [F.col(key), F.col(value)], F.col("_times"), "_last")
    groups = numbered.groupBy(key).agg(
        F.count("*").alias("n"), F.max("_last").alias("_end"), F.sum("_times").alias("_size"))
    ranked = with_group(numbered, groups, key)
    # The two middle places of the group, which are one if its size is odd.
    lower = F.col("_end") - F.floor(F.col("_size") / 2)
    upper = F.col("_end") - F.floor((F.col("_size") - 1) / 2)
    holds = lambda place: (F.col("_last") >= place) & (F.col("_last") - F.col("_times") < place)
    middle = ranked.groupBy(key).agg(
        F.max(F.when(holds(lower), F.col(value))).alias("_a"), F.max(F.when(holds(upper), F.col(value))).alias("_b"))
    return middle.select(key, ((F.col("_a") + F.col("_b")) / 2).alias(name))
