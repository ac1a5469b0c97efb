"""Judging web pages by rules for their addresses and, beyond these, by links.

Pages that a rule judges make their hosts seeds.  Trust flows from hosts with allowed
pages along links, as personalised PageRank; distrust flows from hosts with blocked
pages against the links, to those that point at them.  A host with more distrust than
trust is blocked.  All steps are DataFrame operations.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.llm.shared import stored

HREF = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for pages of ``host`` and its subdomains whose path
    begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to
    Z in lower case; empty for null or an address without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest(rules: list[Rule], value: str) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        chosen = F.when(fits, rule.verdict if value == "verdict" else rule.host + rule.path).otherwise(chosen)
    return chosen


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between hosts: ``source``, ``target`` and ``links``, the number of pages.

    Besides the links in ``html``, a host and the domain above it (of two names or more)
    count as linked both ways, once for each page, since one owner runs both.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(HREF), F.lit(1)))).alias("to"))
    linked = linked.select(F.col("host").alias("source"), _lower(F.col("to")).alias("target"))
    hosts = pages.groupBy("host").agg(F.count("*").alias("pages"))
    names = F.split("host", r"\.")
    above = hosts.select("pages", F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(names) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(names, i, F.size(names)), ".")).alias("chain")).where(F.size("chain") > 1)
    steps = above.select("pages", F.explode(F.arrays_zip(
        F.slice("chain", 1, F.size("chain") - 1).alias("below"), F.slice("chain", 2, F.size("chain")).alias("above"))).alias("step"))
    family = steps.select(F.explode(F.array(
        F.struct(F.col("step.below").alias("source"), F.col("step.above").alias("target"), "pages"),
        F.struct(F.col("step.above").alias("source"), F.col("step.below").alias("target"), "pages"))).alias("edge")).select("edge.*")
    both = linked.groupBy("source", "target").agg(F.count("*").alias("pages")).union(family)
    return both.where("source != target and source != '' and target != ''").groupBy("source", "target").agg(
        F.sum("pages").alias("links"))


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """``trust`` and ``distrust`` of every ``host`` that either reaches.

    ``seeds`` has ``host``, ``allowed`` and ``blocked`` (numbers of pages).  Each kind of
    seed starts with a total of 1; both walks run in the same joins.  They go on until less
    than ``tolerance`` of either total is left to pass on, however long the chains of links.
    """
    ways = edges.select(F.lit("allowed").alias("kind"), "source", "target", "links").union(
        edges.select(F.lit("blocked"), "target", "source", "links"))
    out = ways.groupBy("kind", "source").agg(F.sum("links").alias("out"))
    ways = stored(ways.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("links") / F.col("out")).alias("part")),
                  "host-links")
    start = seeds.unpivot("host", ["allowed", "blocked"], "kind", "pages").where("pages > 0")
    totals = start.groupBy("kind").agg(F.sum("pages").alias("total"))
    start = stored(start.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("score")),
                   "host-seeds")
    step = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    steps, left = [step], 1.0
    while left >= tolerance:
        moved = step.join(ways, (step["kind"] == ways["kind"]) & (step["host"] == ways["source"])).select(
            ways["kind"], F.col("target").alias("host"), (F.col("score") * F.col("part") * damping).alias("score"))
        step = stored(moved.groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-trust")
        steps.append(step)
        # What the next steps will still bring, all of them together.
        totals = step.groupBy("kind").agg(F.sum("score").alias("total")).agg(F.max("total"))
        left = (totals.first()[0] or 0.0) * damping / (1 - damping)
    scores = reduce(DataFrame.union, steps)

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    return scores.groupBy("host").agg(total("allowed").alias("trust"), total("blocked").alias("distrust"))


def judge_pages(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """The verdict on every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest rule that fits, or null),
    ``verdict`` (the rule's; else block if distrust makes up more than ``threshold`` of
    what reached the host, else allow), ``trust`` and ``distrust`` of the host.  A host
    that neither reaches, and a page without a host, is allowed.  Repeated rows are judged
    each, an empty table gives an empty result, and other columns are ignored.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = placed.withColumns({"rule": _longest(rules, "name"), "by_rule": _longest(rules, "verdict")})
    seeds = ruled.groupBy("host").agg(F.count_if(F.col("by_rule") == "allow").alias("allowed"),
                                      F.count_if(F.col("by_rule") == "block").alias("blocked"))
    hosts = stored(spread_trust(host_edges(placed), seeds), "host-verdicts")
    distrusted = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    return ruled.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(distrusted, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
