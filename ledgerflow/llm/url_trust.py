"""URL filters: host and path rules, and trust that spreads over links.

A rule settles every url it fits. The others are judged by their host: trust
spreads from hosts of allowed urls along links, and distrust from hosts of
blocked urls against them, since linking to a bad host speaks against a host.
Both are personalised PageRank, computed on the table of host links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import materialize
from ledgerflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
#: Scores are final once further steps add less than this to their sum, which is at most 2.
TOLERANCE = 1e-3
STEPS_AT_ONCE = 4

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules of each host or of a domain above it."""
    labels = F.split("host", r"\.", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"), F.col("rule_path").alias("path"),
                    F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))
    return (hosts.select("host", F.explode(above).alias("rule_host"))
            .join(rules.select(F.col("verdict").alias("rule_verdict"), F.col("host").alias("rule_host"),
                               F.col("path").alias("rule_path")).distinct(), "rule_host")
            .groupBy("host").agg(F.collect_list(rule).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct (src, dst) between hosts.

    A page links to every other host that an ``href`` names. A host and the
    domain directly above it link to each other, down to names of two labels,
    because one owner runs both.
    """
    named = pages.select("host", F.explode(F.regexp_extract_all(
        F.col("html"), F.lit(r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""), 1)).alias("url"))
    named = named.select(F.col("host").alias("src"), url_host(F.regexp_replace("url", "^//", "http://")).alias("dst"))
    above = pages.select("host").distinct().where(F.size(F.split("host", r"\.")) > 2).select(
        F.col("host").alias("src"), F.regexp_replace("host", r"^[^.]*\.", "").alias("dst"))
    both = named.union(above).union(above.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where("src != '' and dst != '' and src != dst").distinct()


def spread_trust(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust): PageRank from ``seeds`` (``host``, ``trusted``, ``blocked``) over ``links`` (``src``, ``dst``).

    A step adds what the neighbours of each host pass on to what it was given at
    the start. Steps go on until some of them together add less than
    ``tolerance`` of all trust and distrust. Every few steps the scores are
    written to the shared folder, so lost executors never repeat earlier ones.
    """
    out = links.groupBy(F.col("src")).agg(F.count(F.lit(1)).alias("n_out"))
    into = links.groupBy(F.col("dst")).agg(F.count(F.lit(1)).alias("n_in"))
    weighted = links.join(out, "src").join(into, "dst")
    moves = materialize(weighted.select(F.col("src").alias("host"), F.col("dst").alias("to"),
                                        (DAMPING / F.col("n_out")).alias("trust_share"), F.lit(0.0).alias("distrust_share"))
                        .union(weighted.select("dst", "src", F.lit(0.0), DAMPING / F.col("n_in"))), "links")
    totals = seeds.agg(F.sum("trusted"), F.sum("blocked")).first()
    start = materialize(seeds.select(
        "host", ((1 - DAMPING) * F.col("trusted") / (totals[0] or 1.0)).alias("trust"),
        ((1 - DAMPING) * F.col("blocked") / (totals[1] or 1.0)).alias("distrust")), "seeds")
    scores, spread, before = start, 0.0, -1.0
    while spread - before >= tolerance:
        for _ in range(STEPS_AT_ONCE):
            moved = moves.join(scores, "host").select(
                F.col("to").alias("host"), F.col("trust") * F.col("trust_share"), F.col("distrust") * F.col("distrust_share"))
            scores = start.union(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        scores = materialize(scores, "scores")
        # Scores only grow, so the summed change is the change of the sum.
        before, spread = spread, scores.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 0.0
    return scores


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allows or blocks every url of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule
    fits its host and all subdomains if the url's path starts with its path; the
    longest wins, and block wins a tie. Urls without a fitting rule are blocked
    if distrust of their host outweighs its trust, and allowed otherwise.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict``, ``trust`` and ``distrust``, one row per input row. A null url,
    or one without ``://``, has an empty host and path and is allowed. Null pages
    have no links. Empty tables give an empty result.
    """
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = materialize(fitting_rules(placed.select("host").distinct(), rules), "rules")
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    ruled = placed.join(fitting, "host", "left").withColumn("best", best).drop("rules")
    seeds = ruled.where("host != ''").groupBy("host").agg(
        F.avg(F.when(F.col("best.verdict") == "allow", 1.0).otherwise(0.0)).alias("trusted"),
        F.avg(F.when(F.col("best.verdict") == "block", 1.0).otherwise(0.0)).alias("blocked"))
    links = materialize(host_links(pages.select(url_host(F.col("url")).alias("host"), "html")), "links")
    scores = spread_trust(links, seeds)
    own = F.when(F.coalesce(F.col("distrust") > F.col("trust"), F.lit(False)), "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", own).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def url_verdicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    rules = spark.createDataFrame(list(URL_RULES), "verdict string, host string, path string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
