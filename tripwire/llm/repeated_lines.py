"""Removal of line runs that already occur earlier in the corpus.

A document is a sequence of line ids, and every line starts a suffix. Prefix doubling ranks the
suffixes of the whole corpus by their first line, then by the first two lines and so on, each rank
made from two ranks of the length before. Suffixes of equal rank form an interval that shares
this prefix. Only suffixes in an interval with others go on to the next length.

A run counts as repeated if it has enough lines or enough words, or is a whole document. Any
longer run that two places share is made up of overlapping prefixes of the least length, which
all have a copy, so doubling ends there and maximal runs still go whole.

Ranks are hashes rather than positions in sorted order. Only their equality matters here, and
that saves sorting the corpus for every length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.storage import stored
from tripwire.llm.words import find_words, pieces, span_keys
from tripwire.operators.groups import with_group

TEXT = ["doc_id", "text_key"]


def rank_lines(docs: DataFrame) -> DataFrame:
    """One row per text: the ids of its lines with a word, and the number of words up to the end of each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            split = pc.split_pattern(batch.column("text"), "\n")
            words = find_words(split.flatten())
            full = words.counts > 0
            doc = np.repeat(np.arange(batch.num_rows), split.value_lengths().to_numpy(zero_copy_only=False))[full]
            bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            ids = span_keys(words.keys(), words.bounds[:-1], words.bounds[1:])[full]
            total = np.r_[0, np.cumsum(words.counts[full])]
            upto = total[1:] - total[bounds[doc]]
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(v)) for v in (ids.view(np.int64), upto)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in TEXT), *lists], names=[*TEXT, "lines", "upto"])

    return docs.mapInArrow(scan, "doc_id long, text_key long, lines array<long>, upto array<long>")


def in_intervals(suffixes: DataFrame) -> DataFrame:
    """Suffixes that share their ``rank`` with others; ``later`` tells if one of those stands earlier.

    That is in a document with a smaller id, or further up in the same text.
    """
    intervals = suffixes.groupBy("rank").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    own = F.rank().over(Window.partitionBy(*TEXT, "rank").orderBy("at"))
    shared = with_group(suffixes, stored(intervals, "rank-intervals"), "rank").where("n > 1")
    return shared.withColumn("later", (F.col("doc_id") > F.col("first")) | (own > 1)).drop("first", "n")


def doubled(suffixes: DataFrame, step: int) -> DataFrame:
    """Suffixes ranked by ``step`` more lines than before; those too short for that end here."""
    there = Window.partitionBy(*TEXT).orderBy("at").rangeBetween(step, step)
    longer = suffixes.withColumns({"next": F.first("rank").over(there), "end": F.first("end").over(there)})
    return longer.where("next is not null").select(*TEXT, "at", F.xxhash64("rank", "next").alias("rank"), "before", "end")


def repeated_runs(lines: DataFrame, least_lines: int, least_words: int) -> DataFrame:
    """Runs (``at``, ``length``) of each text of :func:`rank_lines` that stand earlier too."""
    whole = lines.where((F.size("lines") < least_lines) & (F.element_at("upto", -1) < least_words)).select(
        *TEXT, F.lit(0).alias("at"), F.xxhash64("lines").alias("rank"), F.size("lines").alias("length"))
    runs = in_intervals(whole).where("later").select(*TEXT, "at", "length")
    line = F.posexplode(F.arrays_zip("lines", "upto")).alias("at", "line")
    suffixes = stored(lines.select(*TEXT, "upto", line).select(
        *TEXT, "at", F.col("line.lines").alias("rank"),
        F.when(F.col("at") > 0, F.get("upto", F.col("at") - 1)).otherwise(0).alias("before"), F.col("line.upto").alias("end")), "suffixes")
    length = 1
    while True:
        suffixes = stored(in_intervals(suffixes), "shared-suffixes")
        enough = F.lit(length >= least_lines) | (F.col("end") - F.col("before") >= least_words)
        runs = runs.unionByName(suffixes.where(F.col("later") & enough).select(*TEXT, "at", F.lit(length).alias("length")))
        if length >= least_lines:
            return runs
        step = min(length, least_lines - length)
        suffixes, length = stored(doubled(suffixes, step), "suffixes"), length + step


def remove_repeated_lines(docs: DataFrame, least_lines: int = 3, least_words: int = 5) -> DataFrame:
    """Every row of ``docs`` without the lines that repeat earlier ones.

    A line goes if it lies in a run that a document with a smaller id has too, or that begins
    further up in the same document. The run has ``least_lines`` lines or ``least_words`` words
    or more; a shorter one counts if it is all of both documents. Lines are equal if their words
    are; lines without a word do not count and stay. Returns ``doc_id``, ``n_lines`` (those with
    a word), ``n_removed``, ``longest_run`` (of removed lines) and ``kept_text``.

    Null and empty texts have no lines and come back as empty texts; long texts are compared whole.
    Rows that repeat an id are no earlier document for each other; rows without an id are returned whole.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    lines = stored(rank_lines(docs.where("doc_id is not null and text is not null")).where(F.size("lines") > 0), "lines")
    runs = repeated_runs(lines, least_lines, least_words)
    removed = runs.groupBy(*TEXT).agg(F.collect_set(F.struct("at", "length")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs"), strict=True):
                lines = (text or "").split("\n")
                full = np.fromiter((bool(line.encode().split()) for line in lines), dtype=bool, count=len(lines))
                n = int(full.sum())
                edges = np.zeros(n + 1, dtype=np.int64)
                if found.is_valid:
                    at, length = (found.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + length, -1)
                gone = np.cumsum(edges[:n]) > 0
                keep = np.ones(len(lines), dtype=bool)
                keep[full] = ~gone
                longest = np.diff(np.flatnonzero(np.r_[True, ~gone, True])).max() - 1
                rows.append((n, int(gone.sum()), int(longest), "\n".join(line for line, k in zip(lines, keep, strict=True) if k)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                             names=["doc_id", "n_lines", "n_removed", "longest_run", "kept_text"])

    return (docs.join(removed, TEXT, "left").select("doc_id", "text", "runs")
            .mapInArrow(cut, "doc_id long, n_lines long, n_removed long, longest_run long, kept_text string"))
