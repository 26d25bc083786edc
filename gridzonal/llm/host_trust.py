"""URL filter: rules on host and path, and trust that spreads over the links between hosts.

Pages that a rule fits get the rule's verdict. For the rest, hosts are judged by the company
they keep: trust starts at hosts that rules allow and follows their links (personalised
PageRank), since good hosts seldom link to bad ones. Distrust starts at hosts that rules block
and runs against the links, to those who link there. A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.llm.tables import saved

# (verdict, host, start of the path). A rule holds for the host and all of its subdomains.
UrlRule = tuple[str, str, str]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
# Rounds whose plan is kept before their result is saved.
PLANNED_ROUNDS = 4


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in small letters; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``rule`` (host and path as text) and ``verdict`` of the longest rule that fits; else null."""
    kind = "struct<rule: string, verdict: string>"
    found = F.lit(None).cast(kind)
    # The last one asked wins: the longest, and of equally long ones a blocking one.
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), r[0] == "block", r)):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``share``: what part of a host's links to others goes to each.

    ``pages`` has ``host`` and ``html``. A page counts once for each host that it links to.
    """
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), lambda x: F.translate(x, CAPITALS, SMALL)))
    pairs = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).where("source != target AND source != ''")
    counted = saved(pairs.groupBy("source", "target").agg(F.count("*").alias("pages")))
    total = counted.groupBy("source").agg(F.sum("pages").alias("total"))
    return counted.join(total, "source").select("source", "target", (F.col("pages") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame, *, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """``host`` and ``score``: personalised PageRank from ``seeds`` (host, score) over ``links``.

    What reaches a host without links is lost in each round; that changes all scores by one
    factor, which drops out when they are set against their sum.
    """
    scores = seeds
    for number in range(1, rounds + 1 if not links.isEmpty() else 1):
        passed = scores.join(links, scores["host"] == links["source"]).select(
            F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")
        )
        started = seeds.select("host", (F.col("score") * (1 - damping)).alias("score"))
        scores = passed.unionByName(started).groupBy("host").agg(F.sum("score").alias("score"))
        if number % PLANNED_ROUNDS == 0:
            scores = saved(scores)
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.select("host", (F.col("score") / total).alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule`` and ``verdict``, ``allow`` or ``block``.

    ``rule`` is null where no rule fits; the host decides then. A host is a seed if rules allow,
    or block, more than half of its pages; hosts that neither kind of score reaches are allowed.
    Null urls and those without ``://`` have an empty host and path and are allowed. Null pages
    have no links. Repeated rows get a row each.
    """
    parts = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.col(html).alias("html"))
    ruled = saved(parts.select("key", "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("by_rule")))
    is_, count = F.col("by_rule.verdict"), F.count("*")
    hosts = saved(
        ruled.where("host != ''").groupBy("host").agg((F.count_if(is_ == "allow") / count).alias("allow"), (F.count_if(is_ == "block") / count).alias("block"))
    )
    links = saved(host_links(parts.select("host", "html")))
    against = links.groupBy("target").agg(F.sum("share").alias("total"))
    against = links.join(against, "target").select(
        F.col("target").alias("source"), F.col("source").alias("target"), (F.col("share") / F.col("total")).alias("share")
    )
    seeds = {side: hosts.where(F.col(side) > 0.5).select("host", F.lit(1.0).alias("score")) for side in ("allow", "block")}
    trust = spread(seeds["allow"], links).select("host", "score", F.lit(0.0).alias("against"))
    distrust = spread(seeds["block"], saved(against)).select("host", F.lit(0.0).alias("score"), F.col("score").alias("against"))
    judged = trust.unionByName(distrust).groupBy("host").agg(F.sum("score").alias("score"), F.sum("against").alias("against"))
    blocked = saved(judged.where("against > score").select("host", F.lit("block").alias("by_links")))
    return ruled.join(blocked, "host", "left").select(
        F.col("key").alias(key), "host", "path", "by_rule.rule", F.coalesce(is_, "by_links", F.lit("allow")).alias("verdict")
    )
