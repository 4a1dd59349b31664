"""How late events arrive, measured as a streaming watermark sees it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.time import minute_of
from tripwire.operators.running import largest_before

DELAYS = (0, 1, 2, 5, 10, 30, 60, 180, 1440, 2880)
MINUTE = 60_000_000


def watermark_loss(events: DataFrame, delays: Sequence[int] = DELAYS) -> DataFrame:
    """For each delay in minutes, the events and behaviour vectors that a live job would lose.

    An event is late if its minute ended before the latest event time among earlier arrivals, less
    the delay. One pass finds by how much each event misses; the delays are then compared at once.
    """
    timed = events.where("event_timestamp is not null").select(
        "item_id", "location_id", minute_of("event_timestamp").alias("minute"), F.unix_micros("event_timestamp").alias("_at"),
        F.unix_micros("ingested_at").alias("_arrived"))
    seen = largest_before(timed, F.col("_arrived"), F.col("_at"), "_seen")
    behind = F.col("_seen") - F.unix_micros("minute") - MINUTE
    late = {d: F.col("_behind") >= d * MINUTE for d in delays}
    groups = seen.withColumn("_behind", behind).groupBy("item_id", "location_id", "minute").agg(
        F.count("*").alias("_rows"), F.max("_behind").alias("_behind"),
        *(F.count_if(condition).alias(f"_late_{d}") for d, condition in late.items()))
    total = groups.agg(
        F.sum("_rows").alias("_rows"), *(F.sum(f"_late_{d}").alias(f"_late_{d}") for d in delays),
        *(F.count_if(condition).alias(f"_damaged_{d}") for d, condition in late.items()))
    rows = [F.struct(
        F.lit(d).alias("delay_minutes"), F.coalesce(f"_late_{d}", F.lit(0)).alias("late_rows"),
        (F.col(f"_late_{d}") / F.col("_rows")).alias("late_share"), F.col(f"_damaged_{d}").alias("damaged_groups")) for d in delays]
    return total.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
