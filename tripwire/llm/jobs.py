"""Jobs that apply the corpus operators to a folder of tables."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.context_tree import score_texts
from tripwire.llm.credentials import STRONG, WEAK, find_credentials, span_text
from tripwire.llm.decontamination import find_leaks
from tripwire.llm.host_trust import judge_urls
from tripwire.llm.near_duplicates import near_duplicate_classes
from tripwire.llm.page_archives import read_page_archives, write_page_archives
from tripwire.llm.quality_forest import COUNTS, judge_quality
from tripwire.llm.repeated_lines import remove_repeated_lines
from tripwire.llm.shared_passages import remove_shared_passages
from tripwire.llm.source_mixing import in_mixed_order, mix_sources
from tripwire.llm.storage import new_folder
from tripwire.llm.target_resampling import resample
from tripwire.llm.token_files import block_documents, read_token_files, write_token_files


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and the quality verdict of every document."""
    judged = judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones."""
    left = remove_shared_passages(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", "kept_sha256")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a tenth of them, chosen by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(table(spark, tables_dir, "documents").withColumn("held_out", held_out))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         "bits_per_byte")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and checksum of every document in stored token files."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                rows = [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, start, ids in block_documents(block)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents in id order, store them as token files and digest what the files hold."""
    path = new_folder(spark, "tokens")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file(), end_id=1)
    return token_digests(spark, path)


def count_of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and spans by kind."""
    found = find_credentials(table(spark, tables_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"] != WEAK.name)
    return found.select("doc_id", *(count_of_kind(k.name).alias(f"n_{k.name}") for k in STRONG),
                        F.sha2(span_text(strong), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicate_classes(table(spark, tables_dir, "documents")).drop("text_key")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in mixed order: small sources weigh more than their size."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return in_mixed_order(mixed.select("doc_id", "source", "block", "slot", "place")).drop("place")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without line runs of earlier ones."""
    left = remove_repeated_lines(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", "longest_run", F.sha2("kept_text", 256).alias("kept_sha256"))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages in web archives and digest what the archives hold."""
    path = new_folder(spark, "archives")
    write_page_archives(table(spark, tables_dir, "pages"), path)
    return read_page_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
