"""Verdicts on urls from rules and from trust that spreads along links between hosts.

Hosts whose pages the rules allow are trusted and pass trust on to the hosts
that they link to.  Hosts whose pages the rules block are distrusted, and so
are, step by step, the hosts that link to them.  Both spread as personalised
PageRank over the host graph; a host is blocked when its distrust exceeds its
trust.  A host that no seed reaches is allowed.

Null urls and urls without ``://`` have an empty host and path, fit no rule
and are allowed.  Repeated pages are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.llm.rows import stored

DAMPING, SETTLED = 0.85, 1e-4
LINK = r"""(?i)href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, and what follows up to ``?`` or ``#``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_of(rules: dict[str, str]) -> Column:
    """The longest rule (host and path) that fits the columns host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: host and score, from seeds (host, seed) along edges (source, target, share).

    Scores only grow.  Steps go on until no host's score grows by more than
    SETTLED of itself, so every host that a seed reaches has one, however far
    away it is.  What all scores together still lack is then at most
    DAMPING / (1 - DAMPING) * SETTLED of their sum, or 0.06%.
    """
    edges, none = stored(edges, "edges"), F.lit(0.0)
    base = stored(seeds.select("host", (F.col("seed") * (1 - DAMPING)).alias("score"), none.alias("before")), "trust")
    score = base
    while not score.where(F.col("score") - F.col("before") > F.col("score") * SETTLED).isEmpty():
        passed = edges.join(score, edges.source == score.host).select(
            F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"), none.alias("before")
        )
        held = score.select("host", none.alias("score"), F.col("score").alias("before"))
        sums = [F.sum(c).alias(c) for c in ("score", "before")]
        score = stored(passed.unionByName(base).unionByName(held).groupBy("host").agg(*sums), "trust")
    return score.select("host", "score")


def shares(links: DataFrame, source: str, target: str) -> DataFrame:
    """Edges from ``source`` to ``target`` with the source's equal share for each."""
    degree = links.groupBy(source).agg(F.count("*").alias("n"))
    joined = links.join(degree, source)
    return joined.select(F.col(source).alias("source"), F.col(target).alias("target"), (1 / F.col("n")).alias("share"))


def judge(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """By page: page_id, host, path, rule and verdict (``allow`` or ``block``).

    ``rules`` maps ``host/path`` to a verdict.  A rule fits its host and all
    subdomains where the path begins with the rule's; the longest one decides.
    """
    plain = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    host, path = host_and_path(F.col("url"))
    named = plain.select("page_id", "html", host.alias("host"), path.alias("path")).withColumn("rule", rule_of(rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    ruled = named.withColumn("ruled", verdict)

    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), lower_ascii))
    links = ruled.where("host <> ''").select("host", F.explode(targets).alias("to")).where("host <> to").distinct()
    links = stored(links, "host-links")
    hosts = ruled.where("host <> ''").groupBy("host").agg(
        F.avg(F.coalesce(F.col("ruled") == "allow", F.lit(False)).cast("double")).alias("allowed"),
        F.avg(F.coalesce(F.col("ruled") == "block", F.lit(False)).cast("double")).alias("blocked"),
    )
    hosts = stored(hosts, "hosts")
    trust = spread(shares(links, "host", "to"), hosts.where("allowed > 0").select("host", F.col("allowed").alias("seed")))
    doubt = spread(shares(links, "to", "host"), hosts.where("blocked > 0").select("host", F.col("blocked").alias("seed")))
    bad = doubt.withColumnRenamed("score", "doubt").join(trust, "host", "left")
    bad = bad.where("doubt > coalesce(score, 0.0)").select("host", F.lit("block").alias("by_links"))
    judged = ruled.select("page_id", "host", "path", "rule", "ruled").join(bad, "host", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", "by_links", F.lit("allow")).alias("verdict"))
