"""Allow or block pages by url rules, and judge the rest by what their host is linked with."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.storage import stored

DAMPING = 0.85
#: Amounts have settled when a round moves at most this share of them.
TOLERANCE = 1e-4
#: A host without a fitting rule is blocked when more than this share of it counts as blocked.
BLOCKED_SHARE = 0.5


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; else empty."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The rest of the url up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    ``rules`` is a short policy list: it becomes one expression, not a join.
    """
    ordered = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    found = [F.when(f, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for f, r in zip(fits, ordered)]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts: ``source``, ``target`` and ``links``, the number of them.

    Every page also counts as one link of its host to itself, since its relative links lead there.
    """
    absolute = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"(?i)\shref\s*=\s*[\"']?(?:[a-z]+:)?//([^/?#\"'\s>]*)"), F.lit(1))
    targets = F.concat(F.array("host"), F.transform(absolute, _lower_ascii))
    return (
        pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
        .where("source != '' and target != ''")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along the links and of distrust against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, amounts of pages. Each round passes
    ``DAMPING`` of a host's amounts to its neighbours, by their numbers of links, and adds the
    rest of its seeds; a host nobody links to passes on nothing. Rounds end when the amounts
    have settled; since each moves ``DAMPING`` times as much as the one before at most, that takes some 60
    rounds on any graph. Returns the seeds' columns with the settled amounts.
    """
    def shares(start: str, end: str, kind: str) -> DataFrame:
        total = links.groupBy(start).agg(F.sum("links").alias("total"))
        return links.join(total, start).select(F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("to"), (F.col("links") / F.col("total")).alias("share"))

    edges = stored(shares("source", "target", "trust").union(shares("target", "source", "distrust")), "host-edges")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "seed")).where("seed > 0")
    start = stored(start, "host-seeds")
    rank = start.withColumnRenamed("seed", "amount")
    while True:
        passed = edges.join(rank, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("share") * F.col("amount")).alias("amount"), F.lit(0.0).alias("before"))
        added = start.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("amount"), F.lit(0.0).alias("before"))
        before = rank.select("kind", "host", F.lit(0.0).alias("amount"), F.col("amount").alias("before"))
        rank = stored(passed.union(added).union(before).groupBy("kind", "host").agg(F.sum("amount").alias("amount"), F.sum("before").alias("before")), "host-rank")
        moved, total = rank.agg(F.sum(F.abs(F.col("amount") - F.col("before"))), F.sum("amount")).first()
        rank = rank.drop("before")
        if not total or moved <= TOLERANCE * total:
            break
    amount = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0.0)).alias(kind)
    return rank.groupBy("host").agg(amount("trust"), amount("distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Allow or block every page by its url (``page_id``, ``url``, ``html``).

    The longest fitting rule decides. Pages without one get their host's verdict: pages under
    allow rules are seeds of trust, pages under block rules seeds of distrust, both spread over
    the links between hosts, and a host is blocked when distrust less trust, per page of the
    host, exceeds ``BLOCKED_SHARE``. A host that neither reaches is allowed, as is an empty one.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, one row
    per input row. A host with a third of all pages is counted on the map side.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    count = lambda verdict: F.sum(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = stored(judged.where("host != ''").groupBy("host").agg(count("allow").alias("trust"), count("block").alias("distrust"), F.count(F.lit(1)).alias("pages")), "hosts")
    spread = propagate(host_links(judged), hosts.drop("pages"))
    blocked = hosts.select("host", "pages").join(spread, "host").where((F.col("distrust") - F.col("trust")) / F.col("pages") > BLOCKED_SHARE).select("host", F.lit("block").alias("by_host"))
    return judged.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict")
    )
