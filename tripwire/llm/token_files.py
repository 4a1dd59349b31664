"""Tokenised documents as concatenated ids with Elias-Fano coded boundaries.

A stored table holds blocks in document order. A block has the token ids of its
documents back to back in the narrowest fixed width, and the ends of the
documents as an Elias-Fano sequence: the low bits of each offset packed, the
high bits in unary. That takes about ``2 + log2(tokens / documents)`` bits a
document, and any offset is found by a select on the unary bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm.words import Words, find_words, pieces

BLOCK_BYTES = 8 << 20
SELECT_STEP = 64
MOST_KNOWN = 1 << 21
WORDS_PER_CALL = 256
BLOCK_SCHEMA = ("part int, block int, n_tokens long, doc_ids array<long>, width int, ids binary, "
                "low_width int, low binary, high binary")


@dataclass
class EliasFano:
    """A non-decreasing sequence of ``n`` offsets in compressed form."""

    n: int
    low_width: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width)) & 1
        high = np.zeros((top >> width) + n + 1, dtype=np.uint8)
        high[(values >> width) + np.arange(n)] = 1
        return cls(n, width, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def __post_init__(self) -> None:
        ones = np.bitwise_count(np.frombuffer(self.high, np.uint8))
        self.before = np.r_[0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), SELECT_STEP), dtype=np.int64))]

    def select(self, i: int) -> int:
        """Offset ``i``, from one directory entry and at most ``SELECT_STEP`` bytes."""
        chunk = int(np.searchsorted(self.before, i, "right")) - 1
        start = chunk * SELECT_STEP
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[start:start + SELECT_STEP], bitorder="little")
        high = 8 * start + int(np.flatnonzero(bits)[i - self.before[chunk]]) - i
        first = i * self.low_width
        packed = int.from_bytes(self.low[first // 8:(first + self.low_width + 7) // 8], "little")
        return high << self.low_width | packed >> first % 8 & (1 << self.low_width) - 1

    def decode(self) -> np.ndarray:
        """All offsets."""
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")
        high = np.flatnonzero(bits) - np.arange(self.n)
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.n * self.low_width, bitorder="little")
        return (high << self.low_width) + low.reshape(self.n, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width))


class WordEncoder:
    """Encodes texts with a tokenizer file, each word it meets once.

    That is exact where the tokenizer drops white space and never joins words
    across it, which a few probes find out; other tokenizers get whole texts.
    Words of letters alone are encoded many in one call where the vocabulary marks
    the last token of a word, so that the ids tell where each word ends. Words are
    kept with their ids, by fingerprint; past ``MOST_KNOWN`` words it starts afresh.
    """

    PROBES = ("a", "The", "don't", "x1,", "\u00e9t\u00e9.", "--", "end,")
    MARKS = ".,;:!?"

    def __init__(self, path: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        ids = self.encode([*self.PROBES, " \n".join(self.PROBES)])
        self.by_word = sum(ids[:-1], []) == ids[-1]
        the, lower, end, comma = self.encode(["The", "the", "end", ","])
        self.ignores_case, self.splits_marks = the == lower, end + comma == ids[len(self.PROBES) - 1]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix:
            self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

        self.forget()

    def forget(self) -> None:
        """Know no words. The pool of ids starts with the end id."""
        self.keys, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool = np.array([self.end_id], dtype=np.uint32)

    def learn(self, words: Words, keys: np.ndarray, first: np.ndarray) -> None:
        """Encode those of the distinct ``keys`` that are new; ``first`` is a place of each among the words."""
        if len(self.keys) > MOST_KNOWN:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, 0)[place] != keys
        new |= place == len(self.keys)
        first, place = first[new], place[new]
        coded = self.encode_words([words.data[a:b].tobytes().decode()
                                   for a, b in zip(words.starts[first], words.ends[first], strict=True)])
        lengths = np.fromiter(map(len, coded), dtype=np.int32, count=len(coded))
        ends = len(self.pool) + np.cumsum(lengths, dtype=np.int64)
        self.pool = np.append(self.pool, np.fromiter(chain(*coded), dtype=np.uint32, count=lengths.sum()))
        self.keys = np.insert(self.keys, place, keys[new])
        self.starts = np.insert(self.starts, place, ends - lengths)
        self.lengths = np.insert(self.lengths, place, lengths)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word: of its letters and of the marks after them, or of the whole."""
        cores = [w.rstrip(self.MARKS) for w in words] if self.splits_marks else words
        cores = [core if core.isalpha() else w for core, w in zip(cores, words, strict=True)]
        marks = [w[len(core):] for core, w in zip(cores, words, strict=True)]
        if self.ignores_case:
            # Of letters alone: special tokens, which hold other characters, are told apart by case.
            cores = [core.lower() if core.isascii() and core.isalpha() else core for core in cores]
        known, distinct = {"": []}, {*cores, *marks} - {""}
        joined = [w for w in distinct if w.isalpha()] if self.closes.any() else []
        groups = [joined[i:i + WORDS_PER_CALL] for i in range(0, len(joined), WORDS_PER_CALL)]
        for group, ids in zip(groups, self.encode([" ".join(g) for g in groups]), strict=True):
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(group):
                known.update((w, ids[a:b]) for w, a, b in zip(group, [0, *ends.tolist()], ends.tolist(), strict=False))
        rest = [w for w in distinct if w not in known]
        known.update(zip(rest, self.encode(rest), strict=True))
        return [known[core] + known[mark] if mark else known[core] for core, mark in zip(cores, marks, strict=True)]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids back to back, each text closed by the end id, and the end of each text."""
        if not self.by_word:
            coded = [[*ids, self.end_id] for ids in self.encode([t or "" for t in texts.to_pylist()])]
            return np.array(list(chain(*coded)), dtype=np.int64), np.cumsum([len(ids) for ids in coded])
        words = find_words(texts)
        keys, first, code = np.unique(words.keys(), return_index=True, return_inverse=True)
        self.learn(words, keys, first)
        known = np.searchsorted(self.keys, keys)
        starts, lengths = np.append(self.starts[known], 0), np.append(self.lengths[known], 1)
        order = np.insert(code, words.bounds[1:], len(keys))
        sizes = lengths[order]
        ends = np.cumsum(sizes)
        ids = self.pool[np.arange(ends[-1]) + np.repeat(starts[order] - ends + sizes, sizes)]
        return ids, ends[words.bounds[1:] + np.arange(len(texts))]


@lru_cache(maxsize=1)
def word_encoder(path: str, end_id: int) -> WordEncoder:
    """The encoder of this Python worker, which later tasks on it use again."""
    return WordEncoder(path, end_id)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, order: list[str] | None = None) -> None:
    """Encode every whole text of ``docs`` and store the blocks at ``path``.

    Documents are stored by ``order`` (by default ``doc_id``), then by text, so
    rows that repeat an id have a fixed order; null ids come first. A null
    text counts as empty and holds only ``end_id``. Other columns are ignored. An
    empty input gives a table without blocks.
    """
    keys = [*(order or ["doc_id"]), "doc_id", "text_key"]
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    texts = (keyed.select(*(F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)), F.col("doc_id").cast("long"), "text")
             .repartitionByRange(*(f"key_{i}" for i in range(len(keys))))
             .sortWithinPartitions(*(f"key_{i}" for i in range(len(keys)))).select("doc_id", "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer, end_id), TaskContext.get().partitionId()
        for block, batch in enumerate(pieces(batches, limit=BLOCK_BYTES)):
            ids, ends = encoder.ids(batch.column("text"))
            width = 2 if ids.max() < 1 << 16 else 4
            bounds = EliasFano.encode(ends)
            row = [part, block, len(ids), batch.column("doc_id").to_pylist(), width, ids.astype(f"<u{width}").tobytes(),
                   bounds.low_width, bounds.low, bounds.high]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.int32(),
                     pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=[
                "part", "block", "n_tokens", "doc_ids", "width", "ids", "low_width", "low", "high"])

    texts.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks, each with ``start``: the ids in all blocks before it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = parts.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("base"))
    within = (blocks.select("part", "block", "n_tokens")
              .withColumn("inner", F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")))
    starts = within.join(before, "part").select("part", "block", (F.col("base") + F.col("inner")).alias("start"))
    return blocks.join(starts, ["part", "block"])


def block_documents(block: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """Id, start among all ids, and token ids of each document of a block."""
    ids = np.frombuffer(block["ids"], f"<u{block['width']}")
    ends = EliasFano(len(block["doc_ids"]), block["low_width"], block["low"], block["high"]).decode()
    for doc_id, a, b in zip(block["doc_ids"], np.r_[0, ends[:-1]], ends, strict=True):
        yield doc_id, block["start"] + int(a), ids[a:b]
