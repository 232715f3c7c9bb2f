"""Allow or block pages by rules and, where no rule fits, by the company their host keeps.

Rules name a host with its subdomains and the beginning of a path; the longest
that fits decides.  Pages that rules decide make their hosts seeds: trust flows
from hosts with allowed pages along links, distrust from hosts with blocked
pages against them, since who links to a bad host is suspect and who is linked
from it is not.  Both are personalised PageRank over links between hosts, run
together; a host with more distrust than trust is blocked.

Links are summed by pair of hosts before anything else, so a host with a third
of all links is a few rows.  Edge cases: a null url or one without ``://`` has an
empty host and path; hosts that neither flow reaches are allowed; links from or
to an empty host and links within a host don't count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecrec.llm.storage import stored, tidied

DAMPING = 0.85
ROUNDS = 12
# Rounds planned together before their result is stored.
ROUNDS_AT_ONCE = 4


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule with its verdict, or null.  ``rules`` maps ``host/path`` to ``allow`` or ``block``."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def _shares(weights: DataFrame, by: list[str], value: str) -> DataFrame:
    """``value`` as a share of its total per ``by``."""
    return weights.join(weights.groupBy(*by).agg(F.sum(value).alias("all")), by).withColumn(value, F.col(value) / F.col("all")).drop("all")


def host_flows(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust``.

    ``links`` holds ``source`` and ``target`` hosts and, if links are already
    counted, their number ``times``; ``seeds`` holds ``flow`` (``trust`` or
    ``distrust``), ``host`` and ``weight``.
    """
    number = F.sum("times") if "times" in links.columns else F.count(F.lit(1))
    pairs = links.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(number.alias("share"))
    forward = pairs.select(F.lit("trust").alias("flow"), F.col("source").alias("host"), F.col("target").alias("next"), "share")
    backward = pairs.select(F.lit("distrust").alias("flow"), F.col("target").alias("host"), F.col("source").alias("next"), "share")
    edges = stored(_shares(forward.union(backward), ["flow", "host"], "share"), "host-links")
    start = stored(_shares(seeds, ["flow"], "weight"), "host-seeds")
    rank = start
    for step in range(1, ROUNDS + 1):
        moved = edges.join(rank, ["flow", "host"]).select("flow", F.col("next").alias("host"), (DAMPING * F.col("share") * F.col("weight")).alias("weight"))
        rank = moved.union(start.withColumn("weight", (1 - DAMPING) * F.col("weight"))).groupBy("flow", "host").agg(F.sum("weight").alias("weight"))
        if step % ROUNDS_AT_ONCE == 0:
            rank = stored(rank, "host-ranks")
    flow = {f: F.coalesce(F.sum(F.when(F.col("flow") == f, F.col("weight"))), F.lit(0.0)).alias(f) for f in ("trust", "distrust")}
    return rank.groupBy("host").agg(*flow.values())


@tidied
def judge_urls(pages: DataFrame, links: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's flows; ``links`` is as in ``host_flows``."""
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = placed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "found.rule", "found.verdict")
    seeds = ruled.where("verdict is not null").groupBy(F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("flow"), "host").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    flows = host_flows(links, seeds)
    by_flow = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return ruled.join(flows, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", by_flow).alias("verdict"), "trust", "distrust")
