"""Storing crawled pages as web archives in which equal payloads are kept once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.groups import with_group
from tripwire.llm.storage import stored
from tripwire.llm.warc import HTTP, use_warc

ID = "urn:page:"


def write_page_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Add a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to the archives at ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id is
    stored as a response. The others become revisits, which refer to it and hold no payload.

    A null page is an empty payload; very long ones are stored whole. Rows that repeat the id
    stored as a response are responses too. Rows without an id refer to others but are never referred to.
    An empty table gives archives without records. Other columns are ignored.
    """
    use_warc(pages.sparkSession)
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").alias("target_uri"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    copies = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"))
    records = with_group(pages, stored(copies, "page-copies"), "payload_digest")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    records.select(
        F.concat(F.lit(ID), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.lit(HTTP).alias("content_type"),
        F.when(revisit, F.concat(F.lit(ID), F.col("original").cast("string"))).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def read_page_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of :func:`write_page_archives`, with ``page_id`` and ``refers_to`` as ids of pages.

    Size and digest of responses are taken from the payload that was read, those of revisits from their headers.
    """
    use_warc(spark)
    page = lambda uri: F.expr(f"try_cast(substring({uri}, {len(ID) + 1}) AS long)")
    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"), "target_uri", "record_type", page("refers_to").alias("refers_to"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "payload")
