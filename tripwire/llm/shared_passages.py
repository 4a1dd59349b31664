"""Removal of passages that already occur in an earlier document.

A word goes if it lies in a window of ``window`` consecutive words that also
starts in a document with a smaller id. Comparing every window with every
other would shuffle one row per word, so windows are found from anchors:
short windows at positions whose remainder modulo ``PERIOD`` is in a
difference cover. Any two equal windows contain an anchor at the same offset,
so only windows around an anchor that two documents share are compared whole.

Equal keys are resolved in two steps. Each piece of text settles the keys that
repeat within it and sends on one document per key; the shuffle then settles
the rest. A passage found in a third of all documents thus costs its
reducer one document per piece of text, not one per occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import stored
from tripwire.llm.words import find_words, mixed, pieces

PERIOD = 31
#: Every difference modulo 31 occurs between two of these remainders.
COVER = (1, 5, 11, 24, 25, 27)
SPANS_SCHEMA = "key long, settled boolean, doc_id long, text_key long, at int"
NAMES = ["key", "settled", "doc_id", "text_key", "at"]


def key_extremes(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each element the smallest and largest document with its key, and whether it is the key's first element."""
    if not len(keys):
        return docs, docs, np.zeros(0, dtype=bool)
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    starts, group = np.flatnonzero(new), np.empty(len(keys), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    first = np.zeros(len(keys), dtype=bool)
    first[order[starts]] = True
    return np.minimum.reduceat(docs[order], starts)[group], np.maximum.reduceat(docs[order], starts)[group], first


def spans(keys: np.ndarray, doc_ids: np.ndarray, text_keys: np.ndarray, at: np.ndarray, later_only: bool) -> pa.RecordBatch:
    """Rows for the shuffle: spans settled within this piece, and those that other pieces may settle."""
    lowest, highest, first = key_extremes(keys, doc_ids)
    settled = doc_ids > lowest if later_only else highest > lowest
    open_ = ~settled | first & ~later_only
    rows = np.r_[np.flatnonzero(settled), np.flatnonzero(open_)]
    is_settled = np.arange(len(rows)) < settled.sum()
    own = mixed(text_keys[rows].view(np.uint64) + doc_ids[rows].view(np.uint64))
    route = np.where(is_settled, own, keys[rows]).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (route, is_settled, doc_ids[rows], text_keys[rows], at[rows].astype(np.int32))], names=NAMES)


def settle(rows: DataFrame, later_only: bool) -> DataFrame:
    """Spans whose key another document has (``later_only``: one with a smaller id), listed per text."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        keys, settled, docs = (table.column(c).to_numpy() for c in NAMES[:3])
        found = settled.copy()
        todo = np.flatnonzero(~settled)
        lowest, highest, _ = key_extremes(keys[todo], docs[todo])
        found[todo] = docs[todo] > lowest if later_only else highest > lowest
        yield from table.select(NAMES[2:]).filter(pa.array(found)).to_batches()

    found = rows.repartition("key").mapInArrow(resolve, "doc_id long, text_key long, at int")
    return found.groupBy("doc_id", "text_key").agg(F.collect_list("at").alias("at"))


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def find_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Anchors of every text that is long enough to hold a window."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_cover = np.isin(np.arange(PERIOD), COVER)
        for batch in pieces(batches):
            words = find_words(batch.column("text"))
            first, keys = words.windows(words.keys(), window - PERIOD + 1)
            doc = words.docs[first]
            at = first - words.bounds[doc]
            use = at_cover[at % PERIOD] & (words.counts[doc] >= window)
            doc = doc[use]
            yield spans(keys[use], column(batch, "doc_id")[doc], column(batch, "text_key")[doc], at[use], False)

    return docs.where("doc_id is not null and text is not null").mapInArrow(scan, SPANS_SCHEMA)


def find_windows(docs: DataFrame, window: int) -> DataFrame:
    """Whole windows around the shared anchors of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch.column("text"))
            anchors = batch.column("at")
            doc = np.repeat(np.arange(batch.num_rows), anchors.value_lengths().to_numpy(zero_copy_only=False))
            near = marked(words.bounds[doc] + anchors.flatten().to_numpy() - PERIOD + 1, PERIOD, len(words.starts))
            first, keys = words.windows(words.keys(), window)
            use = near[first]
            first, keys = first[use], keys[use]
            doc = words.docs[first]
            yield spans(keys, column(batch, "doc_id")[doc], column(batch, "text_key")[doc],
                        first - words.bounds[doc], True)

    return docs.select("doc_id", "text_key", "text", "at").mapInArrow(scan, SPANS_SCHEMA)


def marked(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any ``[start, start + length)``."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, np.clip(starts, 0, n), 1)
    np.add.at(edges, np.clip(starts + length, 0, n), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_shared_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every row of ``docs`` with the words that are left.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the kept words
    joined by one space; null where nothing was removed, as the text itself
    then holds them) and ``kept_sha256``, the digest of the kept words joined so.

    Windows are compared on the input, not on what is left. Null and empty
    texts have no words. Rows that repeat an id are no earlier document for each
    other. Rows without an id are returned whole and take part in no
    comparison. Other columns are ignored.
    """
    if window <= PERIOD:
        raise ValueError(f"window must exceed {PERIOD} words")
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    anchors = settle(find_anchors(docs, window), later_only=False)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            digests = [hashlib.sha256(b" ".join(w)).hexdigest() for w in words]
            shared = batch.column("at").is_valid()
            text = pa.compute.if_else(shared, batch.column("text"), pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(map(len, words), pa.int64()),
                 pa.array(digests), text, batch.column("at")],
                names=["doc_id", "text_key", "n_words", "kept_sha256", "text", "at"])

    joined = docs.join(anchors, ["doc_id", "text_key"], "left")
    texts = stored(joined.mapInArrow(
        summarise, "doc_id long, text_key long, n_words long, kept_sha256 string, text string, at array<int>"), "passages")
    candidates = texts.where("at is not null")
    removed = settle(find_windows(candidates, window), later_only=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone, kept, digests = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("at"), strict=True):
                words = text.encode().split()
                keep = ~marked(np.asarray(starts.values), window, len(words))
                kept.append(b" ".join(compress(words, keep)))
                gone.append(len(words) - int(keep.sum()))
                digests.append(hashlib.sha256(kept[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(gone, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    schema = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    both = candidates.drop("at").join(removed, ["doc_id", "text_key"], "left")
    shortened = both.where("at is not null").select("doc_id", "n_words", "text", "at").mapInArrow(cut, schema)
    whole = texts.where("at is null").unionByName(both.where("at is null"))
    return shortened.unionByName(whole.select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.lit(None).cast("string").alias("kept_text"),
        "kept_sha256"))
