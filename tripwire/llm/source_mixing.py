"""Interleaving sources to target weights by proportionate-fair scheduling.

A source with weight ``w`` should have had ``w * t`` of the first ``t`` blocks. Its
``k``-th block is released when that line passes ``k - 1`` and is due when it passes
``k``. Taking the released block with the earliest deadline keeps every source
within one block of its line. With weights as whole numbers of blocks in a
period, the order repeats, so one period is scheduled and all blocks follow.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SOURCES = 100_000


def whole_shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Blocks of each source in a period: at least one, in sum ``period``, by largest remainders."""
    total = sum(weights.values())
    spare = period - len(weights)
    exact = {s: spare * w / total for s, w in weights.items()}
    shares = {s: 1 + math.floor(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], s))[:period - sum(shares.values())]:
        shares[s] += 1
    return shares


def schedule_period(shares: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks within a period, earliest deadline first."""
    period = sum(shares.values())
    releases = sorted((k * period // n, -(-(k + 1) * period // n), s) for s, n in shares.items() for k in range(n))
    slots, ready, at = {s: [] for s in shares}, [], 0
    for slot in range(period):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        slots[heapq.heappop(ready)[1]].append(slot)
    return slots


def tempered_weights(docs: DataFrame, power: float = 0.5) -> dict[str, float]:
    """Each source's characters to the given power: below 1, small sources gain."""
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1).alias("chars")).limit(MOST_SOURCES + 1).collect()
    if len(sizes) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them first")
    return {r["source"]: float(r["chars"]) ** power for r in sizes}


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = 1 << 18) -> DataFrame:
    """Give every row of ``docs`` its ``block`` within its source and its ``slot`` in the mix.

    Rows are dealt at random, by a hash, to blocks of about ``block_chars``
    characters. Reading blocks by slot keeps each source within one block of its
    weight until a source has no blocks left; the others then go on in their
    proportions. No row is dropped or repeated. ``weights`` needs every source, and
    defaults to ``tempered_weights``. A null source counts as the empty name; null
    texts and null ids are dealt like any other. Columns named ``block``, ``slot`` or
    ``place`` are replaced, all others kept.
    """
    weights = weights or tempered_weights(docs)
    if not weights:
        return docs.withColumns({c: F.lit(None).cast("long") for c in ("block", "slot", "place")})
    slots = schedule_period(whole_shares(weights, max(1000, 10 * len(weights))))
    period = sum(map(len, slots.values()))
    spark = docs.sparkSession
    docs = docs.drop("block", "slot", "place").withColumn("_source", F.coalesce("source", F.lit("")))
    known = spark.createDataFrame(list(slots.items()), "_source string, _slots array<int>")
    sizes = docs.groupBy("_source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("_chars"))
    plan = F.broadcast(sizes.join(known, "_source", "left").select(
        "_source", "_slots", F.greatest(F.lit(1), F.ceil(F.col("_chars") / block_chars)).alias("_blocks")))
    mixed = docs.join(plan, "_source").withColumn("place", F.xxhash64("doc_id", "text"))
    mixed = mixed.withColumn("block", F.pmod(F.xxhash64("place"), F.col("_blocks")))
    own = F.size("_slots")
    slot = F.floor(F.col("block") / own) * period + F.get("_slots", (F.col("block") % own).cast("int"))
    return mixed.withColumn("slot", slot).drop("_source", "_slots", "_blocks")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` sorted for reading from first to last."""
    return docs.orderBy("slot", "place")
