"""Quality rules with an isolation forest over rule statistics.

Every document gets counts that simple quality rules use. Two fixed rules
reject outright. An isolation forest then measures how few random splits
separate a document's statistics from those of a sample, and a score above
the threshold calibrated on labelled documents rejects too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import stored
from tripwire.llm.words import find_words, mixed, pieces

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATS_SCHEMA = "row long, doc_id long, text_key long, " + ", ".join(f"{c} long" for c in COUNTS)
KEYS = ["row", "doc_id", "text_key"]
REPEAT_WINDOW = 5
PRIOR_WORDS, PRIOR_LENGTH = 50, 5
EULER = 0.5772156649


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags in each text."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def later_copies(docs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (text, key) pairs equal an earlier one, and which occur twice or more."""
    keys = mixed(keys ^ mixed(docs.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, repeated = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return later, repeated


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the same text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    docs = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    flat = lines.flatten()
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    later, _ = later_copies(docs, codes)
    return np.bincount(docs[later & (find_words(flat).counts > 0)], minlength=len(texts))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for a column of whole texts."""
    words = find_words(texts)
    data, offsets = words.data, words.offsets
    keys = words.keys()
    sums = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=sums[1:])
    lengths = np.zeros(len(keys) + 1, dtype=np.int64)
    np.cumsum(sums[words.ends] - sums[words.starts], out=lengths[1:])
    docs = words.docs
    first, windows = words.windows(keys, REPEAT_WINDOW)
    _, repeated = later_copies(docs[first], windows)
    edge = np.zeros(len(keys) + 1, dtype=np.int64)
    np.add.at(edge, first[repeated], 1)
    np.add.at(edge, first[repeated] + REPEAT_WINDOW, -1)
    return {
        "n_words": words.counts,
        "word_chars": lengths[words.bounds[1:]] - lengths[words.bounds[:-1]],
        "n_symbols": per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": duplicate_lines(texts),
        "n_repeat_words": per_text(np.cumsum(edge[:-1]) > 0, words.bounds),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every document; ``row`` and ``text_key`` tell repeated ids apart."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts = text_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in KEYS), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                names=[*KEYS, *COUNTS])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(count, STATS_SCHEMA)


def feature_matrix(table: pa.RecordBatch) -> np.ndarray:
    """Mean word length and symbols per word, one row per document.

    Fifty average words are added to each document, so that a short text is
    not strange merely because its shares vary more.
    """
    words, chars, symbols = (table.column(n).to_numpy(zero_copy_only=False).astype(float)
                             for n in ("n_words", "word_chars", "n_symbols"))
    return np.stack([(chars + PRIOR_WORDS * PRIOR_LENGTH) / (words + PRIOR_WORDS),
                     symbols / (words + PRIOR_WORDS)], axis=1)


def average_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search among ``n`` points in a random binary tree."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + EULER) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Complete binary trees in arrays: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    split: np.ndarray
    size: np.ndarray
    depth: int
    sample: int

    @classmethod
    def fit(cls, points: np.ndarray, trees: int, sample: int, seed: int) -> IsolationForest:
        """Grow ``trees`` trees, each on ``sample`` points, by random features and split values."""
        rng = np.random.default_rng(seed)
        sample = min(sample, len(points))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 2 ** (depth + 1) - 1
        feature = np.full((trees, nodes), -1)
        split, size = np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for t in range(trees):
            todo = [(0, points[rng.choice(len(points), sample, replace=False)])] if sample else []
            while todo:
                at, own = todo.pop()
                size[t, at] = len(own)
                varied = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 else []
                if at >= nodes // 2 or not len(varied):
                    continue
                f = rng.choice(varied)
                feature[t, at], split[t, at] = f, rng.uniform(own[:, f].min(), own[:, f].max())
                below = own[:, f] <= split[t, at]
                todo += [(2 * at + 1, own[below]), (2 * at + 2, own[~below])]
        return cls(feature, split, size, depth, sample)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1; about 0.5 for ordinary points."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for feature, split, size in zip(self.feature, self.split, self.size, strict=True):
            at, depth = np.zeros(len(points), dtype=np.int64), np.zeros(len(points))
            for _ in range(self.depth):
                f = feature[at]
                inner = f >= 0
                right = points[rows, np.maximum(f, 0)] > split[at]
                at = np.where(inner, 2 * at + 1 + right, at)
                depth += inner
            total += depth + average_path(size[at])
        return 2.0 ** (-total / len(self.feature) / max(float(average_path(self.sample)), 1e-9))


def calibrated_limit(scored: DataFrame, labels: DataFrame, good_weight: float) -> float:
    """The score above which a document is rejected.

    It maximises the share of poor labelled documents (``quality`` = 0) above
    it, less ``good_weight`` times the share of good ones (1). All labelled rows
    count, in a histogram of a thousand scores. Without both kinds of labels
    the limit is 1, which no score exceeds.
    """
    kinds = labels.select(F.col("doc_id").cast("long"), "quality").where("quality in (0, 1)").distinct()
    seen = (scored.where(~F.col("base_failed")).join(kinds, "doc_id")
            .groupBy(F.ceil(F.col("anomaly") * 1000).alias("bin"))
            .agg(F.count_if(F.col("quality") == 0).alias("poor"), F.count_if(F.col("quality") == 1).alias("good")).collect())
    bins = np.zeros((1001, 2))
    for row in seen:
        bins[row["bin"]] += row["poor"], row["good"]
    if not bins.sum(0).all():
        return 1.0
    above = 1 - np.cumsum(bins, axis=0) / bins.sum(0)
    return float(np.argmax(above[:, 0] - good_weight * above[:, 1])) / 1000


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 100,
    tree_sample: int = 256,
    good_weight: float = 20,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Statistics, score and verdict of every row of ``docs``.

    A document fails the fixed rules with fewer than ``min_words`` words or
    more than ``max_repeat_percent`` percent of words in repeated five-word
    windows. The forest is fitted on at most ``trees * tree_sample`` documents
    that pass them, chosen by a hash of the id; ``calibrated_limit`` sets its
    threshold from all labelled rows.

    Null and empty texts have no words and fail. Repeated rows are judged one
    by one. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = stored(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    passed = stats.where(~F.col("base_failed"))
    sample = passed.orderBy(F.xxhash64("doc_id", F.lit(seed)), "row").limit(trees * tree_sample).toArrow()
    points = np.concatenate([feature_matrix(b) for b in sample.to_batches()] or [np.zeros((0, 2))])
    forest = IsolationForest.fit(points, trees, tree_sample, seed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("anomaly", pa.array(forest.score(feature_matrix(batch)), pa.float64()))

    scored = stored(stats.mapInArrow(score, f"{STATS_SCHEMA}, base_failed boolean, anomaly double"), "text-scores")
    limit = calibrated_limit(scored, labels, good_weight)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))
