"""Benchmark items inside training documents, found by MinHash containment.

An item may be a few lines within a very long document, so the similarity of
the two as sets is near zero and says nothing. What counts is containment: the
share of the item's word shingles that the document has. A random sample of an
item's shingles, here those with the least hashes, hits a document with just
that probability. Items are partitioned by size, and each partition samples as
many shingles as it needs to be sure, or sure but for ``miss``, of a hit.
Documents with a hit are then checked against the item's full shingle set.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.storage import stored

SHINGLE = 5
#: Samples up to this many rows (32 MB) are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def shingles(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per window of five words (letters and digits, lower-cased) with its hash; a shorter text is one window."""
    words = texts.select(*keys, F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ").alias("w"))
    at = words.where(F.get("w", F.lit(0)) != "").select(
        *keys, "w", F.explode(F.sequence(F.lit(0), F.greatest(F.size("w") - SHINGLE, F.lit(0)))).alias("i"))
    return at.select(*keys, F.xxhash64(*(F.get("w", F.col("i") + k) for k in range(SHINGLE))).alias("shingle"))


def sample_items(items: DataFrame, threshold: float, miss: float) -> DataFrame:
    """The shingles of each item with the least hashes, as many as its size partition needs.

    A partition holds items of up to twice its least size. If more shingles are
    sampled than an item may lack, one must hit; for long items fewer leave a chance
    below ``miss``.
    """
    enough = math.ceil(math.log(miss) / math.log(1 - threshold))
    largest = F.pow(2, F.ceil(F.log2("size")))
    needed = F.least(F.floor(largest * (1 - threshold)) + 1, F.lit(enough))
    order = Window.partitionBy("item_id").orderBy(F.xxhash64("shingle", F.lit(1)), "shingle")
    return items.withColumn("place", F.row_number().over(order)).where(F.col("place") <= needed).select("item_id", "shingle")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` and ``containment``, which is
    ``threshold`` or more. Repeated rows of a document or an item give one pair;
    texts that share an id count as one text. An item under five words is found only in texts of the
    same words. Null texts and those without words match nothing. Rows without an id are ignored, as are other columns.
    """
    items = shingles(benchmark.where("item_id is not null"), ["item_id"]).distinct()
    items = stored(items.withColumn("size", F.count("*").over(Window.partitionBy("item_id"))), "benchmark-shingles")
    sample = stored(sample_items(items, threshold, miss), "benchmark-sample")
    bounded = sample.count() <= BROADCAST_ROWS
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    hits = shingles(texts, ["doc_id"]).join(F.broadcast(sample) if bounded else sample, "shingle")
    pairs = stored(hits.select("doc_id", "item_id").distinct(), "leak-candidates")
    suspects = texts.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    found = shingles(suspects, ["doc_id"]).join(F.broadcast(items) if items.count() <= BROADCAST_ROWS else items, "shingle")
    return (found.groupBy("doc_id", "item_id", "shingle").agg(F.first("size").alias("n_shingles"))
            .groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_shared"))
            .join(pairs, ["doc_id", "item_id"], "left_semi")
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("containment") >= threshold))
