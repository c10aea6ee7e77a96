"""Allow or block pages by address: listed rules first, then the host graph.

Rules name a host and a path prefix.  For pages that no rule covers, hosts
are judged by the company they keep.  Trust starts at hosts whose pages are
allowed by rule and follows links forward; distrust starts at hosts whose
pages are blocked and follows links backward, to the hosts that link to them.
A host shares its trust among all its outgoing links, so a single link from a
large site lends little.  A host is blocked when it has some distrust and that
makes up most of its trust and distrust together.

Links are the absolute ones in the pages' html.  A site's hosts also count as
linked through their parent domain (``blog.example.org`` and ``example.org``).
Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import materialize, run_dir

#: (verdict, host, path prefix)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LINK = r"""(?i)(?:href|src)\s*=\s*["']?((?:https?:)?//[^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, and the longest rule that fits with its verdict (null if none)."""
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    fitting = [F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                      & F.col("path").startswith(path),
                      F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    best = F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")
    return pages.withColumn("_rule", best).withColumns(
        {"rule": F.col("_rule.rule"), "rule_verdict": F.col("_rule.verdict")}).drop("_rule")


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct directed edges (source, target, links) between different hosts."""
    linked = pages.select(F.col("host").alias("source"), F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("link"))
    links = linked.select("source", host_of(F.concat(F.lit("x:"), F.regexp_extract("link", "//.*", 0))).alias("target"))
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    site = hosts.select(F.col("host").alias("a"), parent.alias("b")).where("b <> ''")
    both = site.select(F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("target")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("target")))).alias("e")).select("e.source", "e.target")
    return links.unionByName(both).where("source <> target and source <> '' and target <> ''").groupBy(
        "source", "target").agg(F.count("*").alias("links"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.001,
              written_every: int = 4) -> DataFrame:
    """Trust and distrust of every host, once they have settled.

    ``seeds`` has (host, trust, distrust): the shares of a host's pages that
    rules allow and block.  Distrust is the chance that a reader who starts on
    the host and follows links ends on a blocked page: a host that has pages
    under a rule ends the walk on one of its pages, any other leads on with a
    chance of ``damping``.  So it lies between 0 and 1 in a graph of any size.
    Trust is a personalised PageRank from the allowed pages: each host passes
    on ``damping`` of what it receives, in equal parts per outgoing link, and
    a host with many trusted links may exceed 1.  The scores are written to
    shared storage every few rounds, until later rounds can add at most
    ``tolerance`` to any distrust, and that share to all trust together.
    """
    spark = edges.sparkSession
    out = edges.groupBy("source").agg(F.sum("links").alias("sent"))
    share = F.col("links") / F.col("sent")
    shares = edges.join(out, "source").select(F.explode(F.array(
        F.struct(F.col("source").alias("giver"), F.col("target").alias("taker"),
                 share.alias("trust_share"), F.lit(0.0).alias("distrust_share")),
        F.struct(F.col("target").alias("giver"), F.col("source").alias("taker"), F.lit(0.0).alias("trust_share"),
                 share.alias("distrust_share")))).alias("s")).select("s.*")
    # hosts with pages under a rule keep their own shares, which links would only inflate
    open_pages = seeds.select(F.col("host").alias("taker"), (F.col("trust") + F.col("distrust") == 0).cast("double").alias("open"))
    shares = shares.join(open_pages, "taker", "left").withColumn("open", F.coalesce("open", F.lit(1.0))).where("open > 0").groupBy(
        "giver", "taker").agg(*[F.sum(damping * F.col("open") * F.col(f"{c}_share")).alias(f"{c}_share")
                                for c in ("trust", "distrust")])
    shares = materialize(shares, run_dir(spark, "host-shares"))
    # what arrived in the latest round, and the sum of all rounds
    start = seeds.select("host", "trust", "distrust", F.col("trust").alias("new_trust"),
                         F.col("distrust").alias("new_distrust"))
    scores, left = start, 1.0
    while left > tolerance:
        for _ in range(written_every):
            passed = shares.join(scores, shares["giver"] == scores["host"]).select(
                F.col("taker").alias("host"), *[(F.col(f"{c}_share") * F.col(f"new_{c}")).alias(f"new_{c}")
                                                for c in ("trust", "distrust")])
            scores = scores.select("host", "trust", "distrust", F.lit(0.0).alias("new_trust"),
                                   F.lit(0.0).alias("new_distrust")).unionByName(
                passed.select("host", F.col("new_trust").alias("trust"), F.col("new_distrust").alias("distrust"),
                              "new_trust", "new_distrust")).groupBy("host").agg(
                *[F.sum(c).alias(c) for c in ("trust", "distrust", "new_trust", "new_distrust")])
        scores = materialize(scores, run_dir(spark, "host-scores"))
        newest = scores.agg(F.greatest(F.max("new_distrust"), F.try_divide(F.sum("new_trust"), F.sum("trust")))).first()[0]
        left = (newest or 0.0) * damping / (1 - damping)
    return scores.select("host", "trust", "distrust")


def judge_pages(pages: DataFrame, rules=RULES, least: float = 0.1, share: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with (url, html).

    Without a rule, a page is blocked if its host's distrust is over ``least``
    and over ``share`` of its trust and distrust together.  A null url or one
    without ``://`` has an empty host, which no rule covers and no link
    reaches; it is allowed.  Repeated rows stay, each with the same verdict.
    """
    judged = with_rules(pages, rules)
    seeds = judged.where("host <> ''").groupBy("host").agg(
        *[F.avg(F.coalesce(F.col("rule_verdict") == v, F.lit(False)).cast("double")).alias(c)
          for v, c in (("allow", "trust"), ("block", "distrust"))])
    seeds = materialize(seeds, run_dir(pages.sparkSession, "host-seeds"))
    scores = propagate(host_edges(judged), seeds)
    blocked = scores.where((F.col("distrust") > least) & (
        F.col("distrust") > share * (F.col("trust") + F.col("distrust")))).select("host", F.lit(True).alias("_bad"))
    return judged.drop("html").join(blocked, "host", "left").withColumn("verdict", F.coalesce(
        "rule_verdict", F.when(F.col("_bad"), F.lit("block")).otherwise(F.lit("allow")))).drop("_bad", "rule_verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_pages(pages).select("page_id", "host", "path", "rule", "verdict")
