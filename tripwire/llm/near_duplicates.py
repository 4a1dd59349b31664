"""Near-duplicate documents by MinHash bands, verified on full shingle sets.

Documents with the same words form one class from the start. Classes that
agree on all hashes of a band are candidates. Candidate classes that hang
together are compared exactly, in tiles of bounded size, so the pairs of a large
group are counted where they are found and never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.components import connected_components
from tripwire.llm.storage import stored
from tripwire.llm.words import Words, find_words, mixed, pieces, span_keys

SHINGLE = 5
TILE = 256
COLUMNS = 4096


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band: the longest bands that find pairs at ``threshold`` with chance ``recall``."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def text_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; a text of one to four words is one shingle."""
    keys = words.keys()
    first, hashes = words.windows(keys, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    docs = np.r_[words.docs[first], short]
    hashes = np.r_[hashes, span_keys(keys, words.bounds[short], words.bounds[short + 1])]
    order = np.argsort(docs, kind="stable")
    return docs[order], hashes[order]


def sign(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``words_key`` (a hash of the words in order) and the hashes of all bands of each text."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=1 << 20):
            words = find_words(batch.column("text"))
            owners, hashes = text_shingles(words)
            full = np.flatnonzero(words.counts)
            starts = np.searchsorted(owners, full)
            out = np.zeros((batch.num_rows, bands), dtype=np.uint64)
            for i, seed in enumerate(seeds if len(full) else []):
                least = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), starts)
                out[full, i // rows] = mixed(out[full, i // rows] * np.uint64(31) + least + np.uint64(i))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * bands, pa.int32()), pa.array(out.view(np.int64).ravel()))
            key = span_keys(words.keys(), words.bounds[:-1], words.bounds[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(key), pa.array(words.counts, pa.int64()), lists],
                names=["doc_id", "text_key", "words_key", "n_words", "bands"])

    return docs.mapInArrow(scan, "doc_id long, text_key long, words_key long, n_words long, bands array<long>")


def similar(texts: pa.Array, threshold: float) -> np.ndarray:
    """Which pairs of texts have a Jaccard similarity of ``threshold`` or more, as a matrix."""
    owners, hashes = text_shingles(find_words(texts))
    n = len(texts)
    values, code = np.unique(hashes, return_inverse=True)
    pairs = np.unique(code * n + owners)
    code, owners = pairs // n, pairs % n
    sizes = np.bincount(owners, minlength=n)
    shared = np.bincount(code, minlength=len(values)) > 1
    column = (np.cumsum(shared) - 1)[code]
    use = shared[code]
    column, owners = column[use], owners[use]
    common = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((n, COLUMNS), dtype=np.float32)
        block[owners[a:b], column[a:b] - start] = 1
        common += block @ block.T
    links = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    links &= common > 0
    np.fill_diagonal(links, False)
    return links


def compare_tiles(members: DataFrame, threshold: float) -> DataFrame:
    """Exact links within candidate groups: per class and tile the number of links and
    the smallest class it hangs together with."""

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        order = np.argsort(nodes)
        table, nodes = table.take(order), nodes[order]
        links = similar(table.column("text").combine_chunks(), threshold)
        if table.column("left")[0] != table.column("right")[0]:
            chunk = table.column("chunk").to_numpy()
            links &= chunk[:, None] != chunk[None, :]
        root = np.arange(len(nodes))
        while True:
            least = np.minimum(root, np.where(links, root[None, :], len(root)).min(1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        return pa.table({"node": nodes, "root": nodes[root], "links": links.sum(1).astype(np.int64)})

    others = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    tiles = members.withColumn("other", others).withColumns(
        {"left": F.least("chunk", "other"), "right": F.greatest("chunk", "other")})
    return (tiles.select("group", "left", "right", "node", "chunk", "text").groupBy("group", "left", "right")
            .applyInArrow(compare, "node long, root long, links long"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The near-duplicate class of every row of ``docs``.

    Returns ``doc_id``, ``text_key`` (``xxhash64`` of the text), ``class_id`` (the smallest id among the documents that hang
    together by links) and ``n_links``: the other rows with the same words plus the
    different texts whose shingle sets have a Jaccard similarity of ``threshold`` or
    more. ``recall`` is the chance that a pair just at the threshold becomes a
    candidate; no candidate goes unchecked.

    Null and empty texts are alone in their class. So are rows without an id, whose class is null. Rows that
    repeat an id count as rows of their own. Other columns are ignored.
    """
    bands, rows = choose_bands(threshold, recall)
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    signed = stored(sign(docs, bands, rows), "signatures")
    usable = signed.where("n_words > 0 and doc_id is not null")
    classes = stored(usable.groupBy("words_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
    ).select(F.col("words_key").alias("node"), "first.*", "copies", "bands"), "classes")
    in_band = classes.select("node", F.posexplode("bands").alias("band", "key"))
    least = in_band.groupBy("band", "key").agg(F.min("node").alias("v"), F.count("*").alias("n")).where("n > 1")
    edges = in_band.join(least, ["band", "key"]).where("node != v").select(F.col("node").alias("u"), "v")
    groups = connected_components(edges)
    sizes = groups.groupBy("root").agg(F.ceil(F.count_distinct("node") / TILE).alias("chunks"))
    members = (groups.join(sizes, "root").join(classes.select("node", "doc_id", "text_key"), "node")
               .withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")))
               .select("doc_id", "text_key", "node", F.col("root").alias("group"), "chunk", "chunks"))
    texts = stored(docs.join(members, ["doc_id", "text_key"]).dropDuplicates(["node"]).drop("doc_id", "text_key"), "candidates")
    compared = stored(compare_tiles(texts, threshold), "links")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    linked = connected_components(compared.select(F.col("node").alias("u"), F.col("root").alias("v")))
    named = classes.select("node", "doc_id", "copies").join(linked, "node", "left").join(links, "node", "left")
    named = stored(named.withColumn("root", F.coalesce("root", "node")), "linked-classes")
    names = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    per_class = named.join(names, "root").select(
        F.col("node").alias("words_key"), "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    alone = signed.where("n_words = 0 or doc_id is null").select(
        "doc_id", "text_key", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return usable.select("doc_id", "text_key", "words_key").join(per_class, "words_key").drop("words_key").unionByName(alone)
