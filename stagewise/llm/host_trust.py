"""Which pages to keep by their address: rules first, then trust that spreads over links.

A rule names a host, which stands for its subdomains too, and the start of a path.  Hosts
that rules speak for are seeds.  Trust flows from trusted hosts along links; distrust flows from
blocked hosts against them, to those who link there.  Each host takes the average over its own
links, as in a personalised PageRank whose walk starts at that host.  So it does not matter how
many others link to the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.store import stored

DAMPING = 0.85
#: The largest change of a score in the last round; all further rounds together would add less than six times as much.
SETTLED = 1e-4
#: How much more distrust than trust blocks a host.
BLOCK_AT = 0.02

_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both are empty for null and for text without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.net/en/``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def verdict_of(rule: Column, rules: dict[str, str]) -> Column:
    verdict = F.lit(None).cast("string")
    for name, value in rules.items():
        verdict = F.when(rule == name, F.lit(value)).otherwise(verdict)
    return verdict


def host_links(pages: DataFrame) -> DataFrame:
    """How many links lead from each host to each other one: ``source``, ``target`` and ``links``.

    ``pages`` holds host and html.  Links without a host stay on their own host and are left out.
    """
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1))
    return (pages.where("host != ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
            .withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source != target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` from ``links`` and ``seeds`` (host, trust, distrust).

    Each round a host takes ``DAMPING`` of the average score over its links: over those that lead to
    it for trust, over those that lead away for distrust.  The rounds end when no score moves by more
    than ``SETTLED``.  As averages shrink by ``DAMPING`` each time, that takes some 45 rounds at most.
    """
    ways = (links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links")
            .union(links.select(F.lit("distrust"), "target", "source", "links")))
    sums = ways.groupBy("kind", "to").agg(F.sum("links").alias("all"))
    ways = stored(ways.join(sums, ["kind", "to"]).select("kind", "host", "to", (F.col("links") / F.col("all")).alias("part")),
                  "trust-links")
    start = stored(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust"))
                                .alias("kind", "score")).where("score > 0"), "trust-seeds")
    base = start.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"), F.lit(0.0).alias("before"))
    scores = stored(base, "trust-scores")
    settled = ways.isEmpty()
    while not settled:
        passed = ways.join(scores, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("score") * F.col("part") * DAMPING).alias("score"), F.lit(0.0).alias("before"))
        old = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        scores = stored(base.union(passed).union(old).groupBy("kind", "host")
                        .agg(F.sum("score").alias("score"), F.sum("before").alias("before")), "trust-scores")
        settled = (scores.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0] or 0) <= SETTLED
    return scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
                                        for kind in ("trust", "distrust")])


def judged(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row of ``pages``.

    ``rules`` maps rules to verdicts.  A page that no rule fits is blocked if its host has
    gathered clearly more distrust than trust, else allowed.  A host is a trusted seed if a rule
    allows some of its pages, and a blocked one if a rule blocks all of it.  Null urls and null
    html are allowed and link nowhere; repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    named = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    ruled = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = verdict_of(F.col("rule"), rules)
    whole = F.col("rule").endswith("/") & (F.length("rule") - F.length(F.translate("rule", "/", "")) == 1)
    seeds = (ruled.where("rule is not null").groupBy("host")
             .agg(F.max(F.when(verdict == "allow", 1.0).otherwise(0.0)).alias("trust"),
                  F.max(F.when((verdict == "block") & whole, 1.0).otherwise(0.0)).alias("distrust")))
    scores = spread(host_links(named), seeds)
    blocked = stored(scores.where(F.col("distrust") - F.col("trust") > BLOCK_AT)
                     .select("host", F.lit("block").alias("_spread")), "trust-blocked")
    return (ruled.select("page_id", "host", "path", "rule").join(blocked, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce(verdict, "_spread", F.lit("allow")).alias("verdict")))
