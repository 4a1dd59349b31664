"""Secrets in texts, with weak candidates confirmed by the parts around them.

Strong patterns report every match. Weak ones, such as ``pwd: ...``, are too
common in prose to report alone. A credential has several parts, though: an
identifier, a secret and an endpoint. A weak secret counts when an identifier
or endpoint lies within ``scope`` characters of it in the same text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the value, and the value's least length."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


GLUE = r"""["']?\x20*[:=]\x20*["']?"""
STRONG = (
    Kind("assign", rf"(?i:(password|passwd|secret|token|api_?key)){GLUE}([A-Za-z0-9+/_.=-]+)", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Names may be part of longer ones, as in DB_PASS or user-name-2. The last part tells what the value is:
# access_key_id is no secret and user_pwd no identifier, so neither confirms itself.
BEFORE, AFTER = r"(?<![\p{L}\p{N}])", r"(?:[_-][A-Za-z0-9_-]{0,100}+)?"
NO_SECRET = r"(?<![_-](?:id|user|username|login|account|name|url|uri|host))"
NO_IDENTIFIER = r"(?<![_-](?:pass|passwd|password|pwd|passphrase|credential|auth|secret|token|key))"
WEAK_NAMES = "pass|pwd|passphrase|credential|auth|private[_-]?key|(?:secret[_-]?)?access[_-]?key|secret[_-]?key"
IDENTIFIERS = "user|username|login|account|client[_-]?id|access[_-]?key[_-]?id"
WEAK = Kind("linked", rf"(?i:{BEFORE}({WEAK_NAMES}){AFTER}{NO_SECRET}){GLUE}([A-Za-z0-9+/_.=@!-]+)", 2, 6)
PARTNERS = (
    Kind("identifier", rf"(?i:{BEFORE}({IDENTIFIERS}){AFTER}{NO_IDENTIFIER}){GLUE}([A-Za-z0-9@_.-]+)", 2, 3),
    Kind("endpoint", r"\b[a-z][a-z0-9+]*://[A-Za-z0-9._~@:/?=&%-]+", 0, 8),
)
KINDS = (*STRONG, WEAK, *PARTNERS)
REPORTED = [k.name for k in (*STRONG, WEAK)]


def matches(kind: Kind) -> Column:
    """Leftmost non-overlapping matches as lengths: the gap before, the match, its value."""
    text = F.col("text")
    sizes = F.zip_with(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)),
        lambda whole, value: F.struct(F.char_length(whole).alias("size"), F.char_length(value).alias("value")))
    found = F.zip_with(F.split(text, kind.pattern, -1), sizes, lambda gap, m: F.struct(
        F.lit(kind.name).alias("kind"), F.char_length(gap).alias("gap"), m["size"].alias("size"),
        (m["value"] >= kind.least).alias("long_enough")))
    return F.when(text.rlike(kind.pattern), found)


def find_credentials(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Spans of secrets in every row of ``docs``.

    Returns ``doc_id`` and ``spans``, an array of (``start``, ``rank``, ``kind``, ``end``) by
    start and then by the order of ``REPORTED``; offsets count code points and
    ends are exclusive. Kinds may overlap one another. Null and empty texts have no
    spans. Rows that repeat an id are searched one by one. Other columns are
    ignored.
    """
    found = F.flatten(F.array_compact(F.array(*(matches(k) for k in KINDS))))
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
            .select("row", "doc_id", F.posexplode_outer(found).alias("at", "m")).select("row", "doc_id", "at", "m.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far)
    spans = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    spans = spans.withColumn("valid", F.coalesce("long_enough", F.lit(False)))
    in_text = Window.partitionBy("row").orderBy("start", "end", "kind")
    partner = F.col("valid") & F.col("kind").isin("access", *(k.name for k in PARTNERS))
    before = F.max(F.when(partner, F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    # The next partner is the last one seen when the text is read backwards.
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end"), F.desc("kind"))
    after = F.min(F.when(partner, F.col("start"))).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    near = F.coalesce(F.col("start") - F.col("before") <= scope, F.lit(False)) | F.coalesce(
        F.col("after") - F.col("end") <= scope, F.lit(False))
    rank = F.array_position(F.lit(REPORTED), F.col("kind"))
    reported = F.col("valid") & (rank > 0) & ((F.col("kind") != WEAK.name) | near)
    return (spans.withColumns({"before": before, "after": after})
            .groupBy("row", "doc_id")
            .agg(F.sort_array(F.collect_list(F.when(reported, F.struct("start", rank.alias("rank"), "kind", "end")))).alias("spans"))
            .drop("row"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
