"""Corpus-trained scoring of texts by context-tree weighting over bytes.

A text is a sequence of lower-cased words, each closed by a space, and one end
mark. Every byte is coded as eight binary decisions. The decision's context is
the ``DEPTH`` bytes before it, whether they belong to its own word or to earlier
ones, so that the order of words counts. Every context length keeps its own
Krichevsky-Trofimov estimate. Context-tree weighting mixes the estimates of all
lengths by how well each has coded the training texts.

The tree holds every context of the corpus and grows with it, so it is never in
one place. Contexts that end in the same two bytes form a subtree, which one task
weighs. Only the levels above, at most 65,280 decisions, are sent to all tasks.
Texts are held in blocks. Each distinct pair of a context and a byte is counted
once a block before any shuffle, and its code length travels back to the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import stored
from tripwire.llm.words import IS_SPACE, Words, find_words, pieces

DEPTH = 5
#: Contexts that share this many latest bytes form a subtree.
SHARED = 2
#: The end mark; white space, so no word equals it. Before a text's first byte stand only such marks.
END = b"\n"
#: Bytes of text that share one list of distinct words and contexts.
BLOCK_BYTES = 64 << 20
#: Bytes of text that are packed together, and of these the bytes whose contexts are held in memory together.
PIECE_BYTES, STRETCH_BYTES = 2 << 20, 1 << 20
#: Lists of distinct keys that are held before they are merged, and the rows in which merged ones are passed on.
MOST_LISTS, OUTPUT_ROWS = 4, 1 << 16
SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, n_bytes long, "
                "base_score double, score double")


def coded_pairs(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The coded bytes of all texts, a stretch at a time: the text of each byte, and the byte below its context.

    Of the context's ``DEPTH`` bytes the nearest is the lowest.
    """
    n, closed = len(words.counts), np.cumsum(words.ends - words.starts + 1)
    sizes = np.diff(np.r_[0, closed][words.bounds]) + DEPTH + 1
    ends = np.cumsum(sizes)
    before = ((ends - sizes)[:, None] + np.arange(DEPTH)).ravel()
    data, inner = np.full(ends[-1] if n else 0, 0x20, dtype=np.uint8), np.ones(ends[-1] if n else 0, dtype=bool)
    for marks in (before, ends - 1):
        data[marks], inner[marks] = END[0], False
    inner[closed - 1 + words.docs * (DEPTH + 1) + DEPTH] = False
    data[inner] = words.data[~IS_SPACE[words.data]]
    coded = np.ones(len(data), dtype=bool)
    coded[before] = False
    for at in range(DEPTH, len(data), STRETCH_BYTES):
        to = min(at + STRETCH_BYTES, len(data))
        pairs = data[at:to].astype(np.int64)
        for back in range(1, DEPTH + 1):
            pairs |= data[at - back:to - back].astype(np.int64) << 8 * back
        first, last = np.searchsorted(ends, [at, to - 1], "right")
        docs = np.repeat(np.arange(first, last + 1), np.diff(np.r_[at, ends[first:last], to]))
        yield docs[coded[at:to]], pairs[coded[at:to]]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive ``x`` (Stirling's series after a shift by 6)."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The natural logarithm of the Krichevsky-Trofimov probability of such outcomes."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each context's own estimate against its longer contexts, whose log probabilities
    sum to ``below``, and the log probability of the mixture."""
    own = log_estimate(zeros, ones)
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700))), np.logaddexp(own, below) - math.log(2)


def mix(chance: np.ndarray, one: np.ndarray, zeros: np.ndarray, ones: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The probability of each outcome after adding a shorter context to ``chance``, that of the longer ones."""
    own = (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)
    return np.where(zeros + ones > 0, share * own + (1 - share) * chance, chance)


def decisions(symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bit (row) and symbol (column) the decided part of the symbol, after a leading 1, and the outcome."""
    symbol, bit = symbol.astype(np.int64), np.arange(8)[:, None]
    return 1 << bit | symbol >> 8 - bit, symbol >> 7 - bit & 1 == 1


def weigh_subtree(pairs: pa.Table) -> pa.Table:
    """Weigh all contexts that end in the same bytes.

    Returns each pair of a context and a byte with the probabilities of its eight decisions under
    the subtree, and in further rows what the subtree adds to the decisions one level above.
    """
    context, n = pairs.column("context").to_numpy(), np.tile(pairs.column("n").to_numpy(), 8)
    decided, one = decisions(pairs.column("symbol").to_numpy())
    part, one = decided.ravel(), one.ravel()
    chance, first, weighted = np.full(len(part), 0.5), None, None
    for depth in range(DEPTH, SHARED - 1, -1):
        nodes = np.tile((context & (1 << 8 * depth) - 1) << 8, 8) | part
        _, own_first, node = np.unique(nodes, return_index=True, return_inverse=True)
        zeros, ones = np.bincount(node, n * ~one), np.bincount(node, n * one)
        if first is None:
            share, weighted = np.ones(len(zeros)), log_estimate(zeros, ones)
        else:
            share, weighted = weigh(zeros, ones, np.bincount(node[first], weighted, len(zeros)))
        first = own_first
        chance = mix(chance, one, zeros[node], ones[node], share[node])
    above, at = np.unique(part[first], return_inverse=True)
    sums = [np.bincount(at, v) for v in (zeros, ones, weighted)]
    k, rows = len(above), pairs.num_rows
    lists = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * 8, pa.int32()),
                                     pa.array(chance.reshape(8, rows).T.ravel(), pa.float32()))
    schema = pa.schema([("context", pa.int64()), ("symbol", pa.int32()), ("chances", lists.type), ("node", pa.int32()),
                        ("zeros", pa.float64()), ("ones", pa.float64()), ("below", pa.float64())])
    coded = [pairs.column("context").combine_chunks(), pairs.column("symbol").combine_chunks(), lists]
    top = [pa.array((context[0] & 0xFF) << 8 | above, pa.int32()), *map(pa.array, sums)]
    return pa.concat_tables([
        pa.Table.from_arrays([*coded, *(pa.nulls(rows, f.type) for f in list(schema)[3:])], schema=schema),
        pa.Table.from_arrays([*(pa.nulls(k, f.type) for f in list(schema)[:3]), *top], schema=schema)])


@dataclass
class TopLevels:
    """Counts and weights of all decisions after one byte of context, and after none."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, nodes: pa.Table) -> TopLevels:
        at = nodes.column("node").to_numpy()
        sums = [np.bincount(at, nodes.column(c).to_numpy(), 1 << 16) for c in ("zeros", "ones", "below")]
        levels = []
        for _ in range(2):
            share, weighted = weigh(*sums)
            levels.append((sums[0], sums[1], share))
            sums = [v.reshape(-1, 256).sum(0) for v in (sums[0], sums[1], weighted)]
        return cls(levels)

    def log10(self, context: np.ndarray, symbol: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol; ``chances`` has a row for each bit."""
        part, one = decisions(symbol)
        for nodes, (zeros, ones, share) in zip(((context & 0xFF) << 8 | part, part), self.levels, strict=True):
            chances = mix(chances, one, zeros[nodes], ones[nodes], share[nodes])
        return np.log10(chances).sum(0)


def score_pairs(pairs: DataFrame) -> DataFrame:
    """The log10 probability of each distinct ``pair`` of a context and a byte under the tree of all counts ``n``."""
    counts = pairs.groupBy("pair").agg(F.sum("n").cast("double").alias("n")).select(
        F.shiftright("pair", 8).alias("context"), F.col("pair").bitwiseAND(0xFF).cast("int").alias("symbol"), "n")
    ending = F.col("context").bitwiseAND((1 << 8 * SHARED) - 1)
    weighed = stored(counts.groupBy(ending).applyInArrow(
        weigh_subtree, "context long, symbol int, chances array<float>, node int, zeros double, ones double, below double"), "subtrees")
    top = TopLevels.fit(weighed.where("node is not null").groupBy("node").agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, symbol = batch.column("context").to_numpy(), batch.column("symbol").to_numpy()
            log10 = top.log10(context, symbol, batch.column("chances").flatten().to_numpy().reshape(-1, 8).T)
            yield pa.RecordBatch.from_arrays([pa.array(context << 8 | symbol), pa.array(log10, pa.float32())], names=["pair", "log10"])

    return weighed.where("node is null").select("context", "symbol", "chances").mapInArrow(finish, "pair long, log10 float")


def token_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the fingerprint of every token: all words, then each text's end mark as 0."""
    n = len(words.counts)
    return np.r_[words.docs, np.arange(n)], np.r_[words.keys(), np.zeros(n, dtype=np.uint64)].view(np.int64)


def counted(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several lists of keys and counts, with the sums of their counts."""
    keys, of = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(of, np.concatenate([n for _, n in found]), len(keys))


def values_by_key(rows: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the rows that hold a value in column ``name``, in ascending order, and their values."""
    own = rows.select(["key", name])
    own = own.filter(pc.is_valid(own.column(name)))
    keys = own.column("key").to_numpy()
    order = np.argsort(keys)
    return keys[order], own.column(name).to_numpy()[order]


def look_up(keys: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The value of each key, all of which are in ``known``; each distinct key is searched once."""
    encoded = pa.array(keys).dictionary_encode()
    return known[1][np.searchsorted(known[0], encoded.dictionary.to_numpy())][encoded.indices.to_numpy()]


def count_keys(keys: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and how often each stands where ``trained`` is set."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), np.bincount(encoded.indices.to_numpy(), trained, len(encoded.dictionary))


def count_texts(batch: pa.RecordBatch) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The distinct tokens of a batch of texts, and its distinct pairs of a context and a byte, with training counts."""
    words, trained = find_words(batch.column("text"), lower=True), ~batch.column("held_out").to_numpy(zero_copy_only=False)
    docs, keys = token_keys(words)
    return count_keys(keys, trained[docs]), counted([count_keys(pairs, trained[docs]) for docs, pairs in coded_pairs(words)])


def text_blocks(docs: DataFrame) -> DataFrame:
    """Texts in blocks. Some rows of a block have its packed texts; the others hold the fingerprint of a distinct
    ``word`` or a distinct ``pair`` of a context and a byte, both with training counts."""
    schema = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("word", pa.int64()), ("pair", pa.int64()), ("n", pa.int64())])

    def rows(block: int, **columns: pa.Array) -> pa.RecordBatch:
        k = len(next(iter(columns.values())))
        columns["block"] = pa.array(np.full(k, block))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(k, f.type)) for f in schema], schema=schema)

    def distinct(block: int, found: list[tuple]) -> Iterator[pa.RecordBatch]:
        for name, parts in zip(("word", "pair"), zip(*found, strict=True), strict=False):
            keys, counts = counted(parts)
            for at in range(0, len(keys), OUTPUT_ROWS):
                own = slice(at, at + OUTPUT_ROWS)
                yield rows(block, **{name: pa.array(keys[own]), "n": pa.array(counts[own].astype(np.int64))})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, found = TaskContext.get().partitionId() << 32, 0, []
        for batch in pieces(batches, limit=PIECE_BYTES):
            packed = pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield rows(block, texts=pa.array([packed.getvalue().to_pybytes()], pa.binary()))
            found.append(count_texts(batch))
            if len(found) == MOST_LISTS:
                found = [tuple(counted(parts) for parts in zip(*found, strict=True))]
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield from distinct(block, found)
                block, size, found = block + 1, 0, []
        yield from distinct(block, found)

    return docs.mapInArrow(scan, "block long, texts binary, word long, pair long, n long")


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, boolean ``held_out``).

    The model and the baseline learn from the rows that are not held out. Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end mark), ``n_known``
    (those seen in training), ``n_bytes``, ``train_tokens``, ``base_score`` (the log10
    probability under smoothed word frequencies), ``score`` (that under the
    context tree) and ``bits_per_byte``.

    Null and empty texts hold only the end mark. Very long texts are scored whole. Rows that repeat an id are scored one by one. Other
    columns are ignored. With no training rows every byte costs eight bits.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = stored(text_blocks(docs), "text-blocks")
    words, pairs = blocks.where("word is not null"), blocks.where("pair is not null")
    vocabulary = stored(words.groupBy("word").agg(F.sum("n").alias("known")), "vocabulary")
    total, distinct = (n or 0 for n in vocabulary.agg(F.sum("known"), F.count_if(F.col("known") > 0)).first())
    known = words.join(vocabulary, "word").select("block", F.col("word").alias("key"), "known", F.lit(None).cast("float").alias("log10"))
    coded = pairs.join(score_pairs(pairs), "pair").select("block", F.col("pair").alias("key"), F.lit(None).cast("long"), "log10")

    def score_batch(batch: pa.RecordBatch, seen: tuple, coded: tuple) -> pa.Table:
        words, n = find_words(batch.column("text"), lower=True), batch.num_rows
        of, keys = token_keys(words)
        counts, score, sizes = look_up(keys, seen), np.zeros(n), np.zeros(n, dtype=np.int64)
        for docs, pairs in coded_pairs(words):
            score += np.bincount(docs, look_up(pairs, coded), n)
            sizes += np.bincount(docs, minlength=n)
        return pa.table({
            "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": words.counts + 1,
            "n_known": np.bincount(of[counts > 0], minlength=n), "n_bytes": sizes,
            "base_score": np.bincount(of, np.log10((counts + 0.1) / (total + 0.1 * (distinct + 1))), n), "score": score,
        })

    def add_up(key: tuple, texts: pa.Table, values: pa.Table) -> pa.Table:
        seen, coded = (values_by_key(values, c) for c in ("known", "log10"))
        return pa.concat_tables(score_batch(pa.ipc.open_stream(packed.as_buffer()).read_next_batch(), seen, coded)
                                for packed in texts.column("texts"))

    texts = blocks.where("texts is not null").select(F.col("block").alias("text_block"), "texts")
    scored = texts.groupBy("text_block").cogroup(known.union(coded).groupBy("block")).applyInArrow(add_up, SCORE_SCHEMA)
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).withColumn(
        "bits_per_byte", -F.col("score") * math.log2(10) / F.col("n_bytes"))
