"""URL filter: listed rules first, then trust that spreads over the link graph of hosts.

Trust starts at hosts whose pages the rules allow and follows links. Distrust starts at hosts whose
pages the rules block and goes against the links, since a host answers for what it links to. Both
are personalised PageRanks over distinct host edges. A host with clearly more distrust than trust is
blocked, and a page that no rule fits gets the verdict of its host.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.expressions import lower_ascii
from candela.session import shared_dir

DAMPING = 0.85
#: A walk has settled once a round moves less than this share of its weight.
SETTLED = 0.001
#: Rounds between two checkpoints, at which the change is measured.
STRIDE = 4
#: A host is blocked if its distrust exceeds its trust this many times.
BLOCK_AT = 1.5

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Verdict for the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, link) for every absolute link in each page's html."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?([a-z]+://[^"'\s>]+)"""), F.lit(1))
    return pages.select("url", F.explode(links).alias("link"))


def host_edges(links: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from pairs of a page's url and a link."""
    return (links.select(host_of(F.col("url")).alias("source"), host_of(F.col("link")).alias("target"))
            .where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread_trust(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) of all hosts with an edge or a seed.

    ``seeds`` has host, allowed and blocked: weights from which trust and distrust start. Each walk
    stays a probability distribution if its seeds have any weight, but for what dead ends lose. Both
    go on until they have settled, which takes no more rounds on a larger graph: each round changes
    at most ``DAMPING`` times as much as the one before.
    """
    shared_dir(edges.sparkSession)
    seeds = seeds.where("allowed > 0 or blocked > 0")
    all_seeds = seeds.agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked")).first()
    start = seeds.select("host", *(
        (F.coalesce(F.col(name), F.lit(0)) / F.lit(float(total or 1))).alias(to)
        for name, total, to in (("allowed", all_seeds[0], "start_trust"), ("blocked", all_seeds[1], "start_distrust"))))
    out = edges.groupBy("source").agg(F.sum("links").alias("sent"))
    into = edges.groupBy("target").agg(F.sum("links").alias("received"))
    edges = (edges.join(out, "source").join(into, "target")
             .select("source", "target", (F.col("links") / F.col("sent")).alias("forward"),
                     (F.col("links") / F.col("received")).alias("back")).checkpoint())
    none = F.lit(0.0)
    hosts = edges.select(F.explode(F.array("source", "target")).alias("host")).distinct()
    state = (hosts.join(start, "host", "full")
             .select("host", F.coalesce("start_trust", none).alias("start_trust"),
                     F.coalesce("start_distrust", none).alias("start_distrust"))
             .withColumns({"trust": F.col("start_trust"), "distrust": F.col("start_distrust")}).checkpoint())
    step, change = 0, 1.0
    while change >= SETTLED:
        step += 1
        flows = (edges.join(state, edges["source"] == state["host"])
                 .select(F.col("target").alias("host"), (F.col("trust") * F.col("forward")).alias("t"), none.alias("d"))
                 .unionByName(edges.join(state, edges["target"] == state["host"])
                              .select(F.col("source").alias("host"), none.alias("t"),
                                      (F.col("distrust") * F.col("back")).alias("d"))))
        state = (state.join(flows.groupBy("host").agg(F.sum("t").alias("t"), F.sum("d").alias("d")), "host", "left")
                 .select("host", "start_trust", "start_distrust", F.col("trust").alias("last_trust"),
                         F.col("distrust").alias("last_distrust"), *(
                     (F.coalesce(F.col(flow), none) * DAMPING + F.col(f"start_{name}") * (1 - DAMPING)).alias(name)
                     for flow, name in (("t", "trust"), ("d", "distrust")))))
        if step % STRIDE == 0:
            state = state.checkpoint()
            moved = (F.sum(F.abs(F.col(name) - F.col(f"last_{name}"))) for name in ("trust", "distrust"))
            change = state.agg(F.coalesce(F.greatest(*moved), none)).first()[0]
    return state.select("host", "trust", "distrust")


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. ``rules`` is a hand-kept policy."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host, r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], edges: DataFrame) -> DataFrame:
    """Verdict on each page's url.

    ``pages`` has page_id and url; other columns are ignored. ``edges`` comes from ``host_edges``.
    Returns for each row page_id, host, path, rule (the rule that decided, as host and path, or null),
    verdict (allow or block), trust and distrust of the host. A null url, or one without ``://``, has
    an empty host and path. Hosts that no walk reaches are allowed. Repeated pages are judged alike.
    """
    judged = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    seeds = judged.where("found is not null").groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked"))
    ranks = spread_trust(edges, seeds)
    verdict = F.when(F.col("distrust") > F.col("trust") * BLOCK_AT, "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", verdict).alias("verdict"), "trust", "distrust")
