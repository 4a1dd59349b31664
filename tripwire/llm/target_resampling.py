"""Drawing documents that resemble a target set, by importance resampling.

The words of a text, and runs of them, are counted in hashed buckets. A bucket's gain says
how much more common it is in the target texts than in all documents; a document's
weight is the mean gain of its features. Adding random noise of the right shape to
the weights and taking the highest sums draws documents in proportion to their likelihood ratio.

Lines repeat a lot in web text. To count all documents, texts are cut into lines,
each different line is counted once, and its counts are multiplied by its
occurrences. Runs of words across a line end depend on both lines and are counted apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import stored
from tripwire.operators.running import running_sum

#: Lower-cases ASCII letters and blanks every other ASCII character but digits.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def run_keys(words: list[bytes], longest: int) -> Iterator[int]:
    """The checksum of every run of 1 to ``longest`` words, joined by one space."""
    for i, word in enumerate(words):
        key = zlib.crc32(word)
        yield key
        for following in words[i + 1:i + longest]:
            key = zlib.crc32(b" " + following, key)
            yield key


def crossing_keys(text: str | None, longest: int) -> Iterator[int]:
    """The checksums of those runs that hold words of more than one line."""
    lines = [words_of(line) for line in (text or "").split("\n")]
    words = [word for line in lines for word in line]
    line_ends = np.cumsum([len(line) for line in lines]).repeat([len(line) for line in lines])
    for i, end in enumerate(line_ends):
        if end < i + longest:
            key = zlib.crc32(words[i])
            for j in range(i + 1, min(i + longest, len(words))):
                key = zlib.crc32(b" " + words[j], key)
                if j >= end:
                    yield key


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How often the features of all ``texts`` (``text``) fall into each bucket."""

    def counted(keys: Callable[[str | None], Iterator[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(buckets, dtype=np.int64)
            for batch in batches:
                for text, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    found = np.fromiter(keys(text), dtype=np.int64) % buckets
                    np.add.at(total, found, times)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])
        return count

    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    counts = lines.mapInArrow(counted(lambda line: run_keys(words_of(line), longest)), "bucket long, n long")
    if longest > 1:
        across = texts.select("text", F.lit(1).alias("times"))
        counts = counts.unionByName(across.mapInArrow(counted(lambda text: crossing_keys(text, longest)), "bucket long, n long"))
    out = np.zeros(buckets, dtype=np.int64)
    # At most one row per bucket reaches the driver.
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed bucket shares in the target and in all documents, rounded down."""
    n = len(docs)
    s, t = docs.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a draw from the standard Gumbel distribution, fixed by ``doc_id`` and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, preferring those like ``target`` (``text``).

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``, which counts the drawn ones from 1 and is null for
    others. Equal scores rank by ``doc_id``; rows that repeat an id rank one after the other.

    Words are runs of ASCII letters and digits and of all non-ASCII characters; features are runs
    of 1 to ``longest`` words. Texts are read whole, however long. Null and empty texts have
    no features and weight 0, and so have all documents if both tables are empty. A null id
    ranks first among equal scores. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes = []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                found = gains[np.fromiter(run_keys(words, longest), dtype=np.int64) % buckets]
                sizes.append((len(words), len(found), int(found.sum()) // max(1, len(found))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*sizes, strict=True))],
                names=["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "document-weights")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    ranked = running_sum(scored.where(long_enough), [F.desc("score"), F.asc("doc_id")], F.lit(1), "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    return ranked.withColumn("rank", rank).unionByName(scored.where(~long_enough), allowMissingColumns=True)
