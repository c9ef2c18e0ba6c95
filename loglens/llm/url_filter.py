"""URL filtering by rules, and by link-graph propagation where no rule fits.

Trust starts at the hosts of allowed pages and follows links (personalised
PageRank). Distrust starts at the hosts of blocked pages and follows links
backwards, to the hosts that point at them. A host with more distrust than
trust is blocked.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import saved


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """A struct ``length, rule, verdict`` of the longest rule that fits, or null."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in rules]
    return F.array_max(F.array(*fitting)) if rules else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target`` URLs of the absolute links in each page's anchors."""
    targets = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?([a-z][a-z0-9+.-]*://[^\"'\s>]+)"), F.lit(1))
    return pages.select(F.col(url).alias("source"), F.explode(targets).alias("target"))


def domain_links(pages: DataFrame, url: str = "url") -> DataFrame:
    """``source, target`` from each page's host to its parent domain, and on up to the last two names.

    A site and its subdomains belong together even where no page links them:
    trust reaches the parent, and distrust in the parent its subdomains.
    """
    hosts = pages.select(url_host(F.col(url)).alias("host")).distinct().where(r"host rlike '[^0-9.]'")
    names = hosts.select(F.split("host", r"\.").alias("names")).where("size(names) > 2")

    def domain(first: Column) -> Column:
        return F.concat(F.lit("://"), F.array_join(F.slice("names", first, F.size("names")), "."))

    steps = F.transform(F.sequence(F.lit(1), F.size("names") - 2), lambda i: F.struct(domain(i).alias("source"), domain(i + 1).alias("target")))
    return names.select(F.inline(steps)).distinct()


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = 20, follow: float = 0.85) -> DataFrame:
    """``kind, host, mass`` after ``rounds`` steps of personalised PageRank.

    ``edges`` is ``kind, host, to, share`` with the shares of a host's edges
    summing to 1; ``seeds`` is ``kind, host, seed`` with the seeds of a kind
    summing to 1. Each kind spreads on its own.
    """
    mass = seeds.withColumnRenamed("seed", "mass")
    for step in range(1, rounds + 1):
        sent = edges.join(mass, ["kind", "host"]).select("kind", F.col("to").alias("host"), (follow * F.col("mass") * F.col("share")).alias("mass"))
        mass = (sent.union(seeds.select("kind", "host", (1 - follow) * F.col("seed")))
                .groupBy("kind", "host").agg(F.sum("mass").alias("mass")))
        if step % 4 == 0:
            mass = saved(mass, "host-mass")
    return mass


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages``.

    ``links`` is ``source, target`` (URLs). The longest fitting rule decides. A
    page without one is blocked if its host has more distrust than trust; hosts
    that neither reaches, and URLs without a host, are allowed.
    """
    judged = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))

    ends = links.select(url_host(F.col("source")).alias("host"), url_host(F.col("target")).alias("to"))
    counted = saved(ends.where("host != '' AND to != '' AND host != to").groupBy("host", "to").agg(F.count("*").alias("n")), "host-links")
    both = counted.select(F.lit("trust").alias("kind"), "host", "to", "n").union(
        counted.select(F.lit("distrust"), F.col("to"), F.col("host"), "n"))
    edges = saved(both.join(both.groupBy("kind", "host").agg(F.sum("n").alias("all")), ["kind", "host"])
                  .select("kind", "host", "to", (F.col("n") / F.col("all")).alias("share")), "host-edges")
    marked = (judged.where("found IS NOT NULL AND host != ''")
              .groupBy(F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(F.count("*").alias("n")))
    marked = saved(marked, "host-seeds")
    seeds = (marked.join(marked.groupBy("kind").agg(F.sum("n").alias("all")), "kind")
             .select("kind", "host", (F.col("n") / F.col("all")).alias("seed")))

    mass = propagate(edges, seeds).groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")))
    by_method = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.join(mass, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_method).alias("verdict"), "trust", "distrust")
