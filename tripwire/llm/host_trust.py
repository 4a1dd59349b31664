"""URL verdicts from path rules and trust that spreads along links between hosts.

Rules decide the URLs they fit. For all others the host counts. Trust starts at
hosts whose pages rules allow and follows links; distrust starts at hosts
whose pages rules block and follows links backwards, since a host that links to
blocked ones is suspect. Both are personalised PageRanks that start from the share of
a host's pages that rules allow or block, so one blocked page does not condemn a large host.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import stored

#: Verdict by host and path prefix; a rule covers subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]*://[^"'\s>]*)"""
PARTS = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, in lower case."""
    host = F.regexp_extract(url, PARTS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as text, or null."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    return rule


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts with the share each has of its host's links."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("url"))
    counts = (links.select(F.col("host").alias("source"), url_host(F.col("url")).alias("target"))
              .where("source != '' and target != '' and source != target").groupBy("source", "target").count())
    return stored(counts, "host-links")


def spread(links: DataFrame, seeds: DataFrame, damping: float, rounds: int) -> DataFrame:
    """Personalised PageRank of every host (``kind``, ``host``, ``rank``) for each kind of seed.

    ``links`` has ``kind``, ``source``, ``target`` and ``count``; ``seeds`` has ``kind``, ``host`` and
    ``seed``, the host's rank before links add to it. Each round shortens the rest by ``damping``.
    """
    total = links.groupBy("kind", "source").agg(F.sum("count").alias("total"))
    links = stored(links.join(total, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("count") / F.col("total")).alias("share")), "link-shares")
    start = seeds.select("kind", "host", F.col("seed").alias("rank"))
    ranks = start
    for done in range(1, rounds + 1):
        passed = ranks.join(links, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank"))
        ranks = passed.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if done % 4 == 0 or done == rounds:
            ranks = stored(ranks, "host-ranks")
    return ranks


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, damping: float = 0.85, rounds: int = 12,
               least_distrust: float = 0.5) -> DataFrame:
    """The verdict on the URL of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (that decided, or null), ``verdict`` (allow or
    block), ``trust`` and ``distrust`` of the host. Without a rule, a host whose distrust
    exceeds its trust by more than ``least_distrust`` is blocked. Without links that means that
    rules block more of its pages than they allow, by over half of all its pages.

    A null URL, or one without ``://``, has an empty host and path and is allowed.
    Null html has no links. Repeated rows are judged one by one. Other columns are ignored.
    """
    rules = RULES if rules is None else rules
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    kind = F.lit("none")
    for text, verdict in rules.items():
        kind = F.when(F.col("rule") == text, F.lit(verdict)).otherwise(kind)
    parts = parts.withColumn("kind", kind)
    links = host_links(parts)
    backwards = links.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "count")
    links = links.select(F.lit("allow").alias("kind"), "source", "target", "count").unionByName(backwards)
    shares = parts.groupBy("host").agg(*(F.avg((F.col("kind") == k).cast("double")).alias(k) for k in ("allow", "block")))
    seeds = shares.unpivot("host", ["allow", "block"], "kind", "seed").where("seed > 0")
    seeds = stored(seeds.select("kind", "host", "seed"), "host-seeds")
    ranks = spread(links, seeds, damping, rounds).groupBy("host").pivot("kind", ["allow", "block"]).agg(F.first("rank"))
    judged = parts.drop("html").join(ranks.withColumnsRenamed({"allow": "trust", "block": "distrust"}), "host", "left")
    judged = judged.fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") - F.col("trust") > least_distrust, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule",
                         F.when(F.col("rule").isNull(), by_host).otherwise(F.col("kind")).alias("verdict"), "trust", "distrust")
