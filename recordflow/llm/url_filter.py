"""Allow or block web pages by url rules, and by the links between hosts where no rule fits.

Trust starts at hosts with allowed pages and follows links forward; distrust starts at hosts with
blocked pages and follows links backward, to hosts that point at them. Both are personalised
PageRank scores, and a host with more distrust than trust is blocked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.frames import read_table, saved

#: Verdict and rule: a host, which covers its subdomains, and the start of the path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""
#: Share of a score that moves on over links, and the share of what first moved below which moving may end.
DAMPING, TOLERANCE = 0.85, 0.01


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), string.ascii_uppercase,
                                  string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The (verdict, rule) of the longest rule that fits, or null."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        fitting.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fitting)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, with each one's share of the links out of and into its ends."""
    targets = F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)),
                          lambda link: host_of(F.concat(F.lit(":"), F.regexp_extract(link, "//.*", 0))))
    counted = (pages.where(F.contains("html", F.lit("//"))).select("host", F.explode(targets).alias("target"))
               .where("host != target and host != '' and target != ''").groupBy("host", "target").agg(F.count("*").alias("n")))
    links = saved(counted)
    out = links.groupBy("host").agg(F.sum("n").alias("out"))
    into = links.groupBy("target").agg(F.sum("n").alias("into"))
    return saved(links.join(out, "host").join(into, "target").select(
        "host", "target", (F.col("n") / F.col("out")).alias("forward"), (F.col("n") / F.col("into")).alias("backward")))


def propagated(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after both have spread from the seeds over the links."""
    trust = spread(seeds.select("host", F.col("trust").alias("score")),
                   links.select("host", "target", F.col("forward").alias("share")))
    distrust = spread(seeds.select("host", F.col("distrust").alias("score")),
                      links.select(F.col("target").alias("host"), F.col("host").alias("target"), F.col("backward").alias("share")))
    both = trust.select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust")).union(
        distrust.select("host", F.lit(0.0), "score"))
    return both.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host`` and ``score`` after the seeds' scores have moved over links from ``host`` to ``target``.

    A score is the sum over all walks from the seeds, so each round only moves on what arrived in
    the round before. It ends when little of what the seeds put on links is left to move and no
    host was reached for the first time.
    """
    def summed(scores: DataFrame) -> DataFrame:
        return scores.groupBy("host").agg(F.sum("score").alias("score"))

    scores = moving = saved(seeds.where("score > 0"))
    first, rounds = None, 0
    while True:
        moving = saved(summed(links.join(moving, "host").select(
            F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))).where("score > 0"))
        left = moving.agg(F.sum("score")).first()[0] or 0.0
        first = left if first is None else first
        ends = left <= TOLERANCE * first and moving.join(scores, "host", "left_anti").isEmpty()
        scores, rounds = scores.union(moving), rounds + 1
        if ends:
            return summed(scores)
        if rounds % 10 == 0:  # keeps the plan short on long chains of hosts
            scores = saved(summed(scores))


def judge_pages(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored and repeated rows stay
    repeated. A null url has an empty host and path, which no rule fits. Without a rule, a page is
    blocked if its host has more distrust than trust, and allowed otherwise.
    """
    url = F.col("url")
    placed = pages.select("page_id", "html", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = placed.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    share = [F.avg((F.coalesce(F.col("fit.verdict"), F.lit("")) == v).cast("double")).alias(name)
             for v, name in (("allow", "trust"), ("block", "distrust"))]
    seeds = judged.groupBy("host").agg(*share).where("trust + distrust > 0")
    scores = propagated(seeds, host_links(placed))
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page of the ``pages`` table."""
    return judge_pages(read_table(spark, folder, "pages"))
