"""From raw documents to a tokenised training corpus.

``STAGES`` lists the steps in order. Each takes the documents that the one before
kept and returns those it keeps; the last returns what its token files hold.
``run`` applies them to a folder of tables, with every result stored as Parquet
below the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.decontamination import find_leaks
from tripwire.llm.jobs import table, token_digests, tokenizer_file
from tripwire.llm.near_duplicates import near_duplicate_classes
from tripwire.llm.quality_forest import judge_quality
from tripwire.llm.source_mixing import in_mixed_order, mix_sources
from tripwire.llm.storage import new_folder, stored
from tripwire.llm.token_files import write_token_files


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text are not in ``rejected`` (``doc_id``, ``text_key``)."""
    rejected = rejected.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = docs["doc_id"].eqNullSafe(rejected["_id"]) & (F.xxhash64(docs["text"]) == rejected["_key"])
    return docs.join(rejected, same, "left_anti")


def rows_of(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` beside whole rows as ``row``, whose own columns can't clash with those that a step adds."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = judge_quality(docs, table(spark, tables_dir, "labels"))
    return without(docs, judged.where("not kept"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, and repeated rows once."""
    classes = stored(near_duplicate_classes(docs), "document-classes")
    kept = without(docs, classes.where("doc_id != class_id"))
    return rows_of(kept, "doc_id", F.xxhash64("text").alias("key")).dropDuplicates(["doc_id", "key"]).select("row.*")


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    leaks = find_leaks(docs, table(spark, tables_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def interleave_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Store the documents in mixed order."""
    return in_mixed_order(mix_sources(rows_of(docs, "doc_id", "text", "source"))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents in the order in which they are stored."""
    path = new_folder(spark, "tokens")
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    write_token_files(placed, path, tokenizer_file(), end_id=1, order=["file", "at"])
    return token_digests(spark, path)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", keep_unleaked),
    ("source mixing", interleave_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
