"""Verdicts on urls: explicit rules first, then trust that spreads along links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.session import written

#: (host, path, verdict) of the standing rules.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: However far from the seeds, the rank of a host that they reach does not fall to zero.
LEAST_RANK = 1e-300
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains of it, on urls whose path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        at_host = (host == rule_host) | host.endswith("." + rule_host)
        named = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(at_host & path.startswith(rule_path), named).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``weight``: how many links lead from one host's pages to another host.

    A relative link stays on its host. ``pages`` has ``host`` and ``html``.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    elsewhere = F.regexp_extract("link", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    return (
        pages.where(F.col("host") != "")
        .select(F.col("host").alias("src"), target.alias("link"))
        .select(
            "src",
            F.when(elsewhere != "", F.translate(elsewhere, UPPER, LOWER)).otherwise(F.col("src")).alias("dst"),
        )
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def personalised_rank(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
) -> DataFrame:
    """``host`` and ``rank``: PageRank that restarts at the seeds.

    ``seeds`` has ``host`` and ``rank``, its share of the restarts. Each step passes a host's rank
    along its links in proportion to their weight. A host without links passes nothing on; this
    lowers all ranks alike, and ranks are only compared with each other. Steps end when none has
    reached a new host or changed any host's rank by more than ``tolerance`` of it, so ranks far
    from the seeds are as exact as those near them.
    """
    out = links.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = written(
        links.join(out, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")),
        "link-shares",
    )
    none = F.lit(0.0)
    restart = seeds.select("host", (F.col("rank") * (1 - damping)).alias("rank"), none.alias("before"))
    rank = seeds
    while True:
        moved = shares.join(rank, shares["src"] == rank["host"]).select(
            F.col("dst").alias("host"), (F.col("share") * F.col("rank") * damping).alias("rank"), none.alias("before")
        )
        before = rank.select("host", none.alias("rank"), F.col("rank").alias("before"))
        rank = written(
            moved.unionByName(restart).unionByName(before).groupBy("host").agg(
                F.greatest(F.sum("rank"), F.lit(LEAST_RANK)).alias("rank"), F.sum("before").alias("before")
            ),
            "host-ranks",
        )
        if rank.where(F.abs(F.col("rank") - F.col("before")) > F.col("rank") * tolerance).isEmpty():
            return rank.select("host", "rank")


def judge_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    rules=RULES, least_trust: float = 0.5,
) -> DataFrame:
    """Per row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust``.

    A url that a rule fits gets that rule's verdict. Its host is a seed: of trust for each allowed
    url, of distrust for each blocked one. Trust follows links forwards, since trusted hosts link to
    good ones; distrust follows them backwards, to the hosts that link to blocked ones. A host's
    ``trust`` is its trust over trust plus distrust; other urls are blocked where that is below
    ``least_trust``. A host that neither reaches has trust 1 and is allowed, as are urls without
    a host. A null url or html is read as empty.
    """
    read = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    ).select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    judged = read.withColumn("found", rule_of(F.col("host"), F.col("path"), rules))
    links = written(host_links(read), "host-links")
    ruled = written(
        judged.where("found is not null").groupBy("host").agg(
            F.count_if(F.col("found.verdict") == "allow").cast("double").alias("allow"),
            F.count_if(F.col("found.verdict") == "block").cast("double").alias("block"),
        ),
        "seed-hosts",
    )
    trust = personalised_rank(links, ruled.select("host", F.col("allow").alias("rank")).where("rank > 0"))
    backwards = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    distrust = personalised_rank(backwards, ruled.select("host", F.col("block").alias("rank")).where("rank > 0"))
    hosts = (
        trust.select("host", F.col("rank").alias("good"), F.lit(0.0).alias("bad"))
        .unionByName(distrust.select("host", F.lit(0.0).alias("good"), F.col("rank").alias("bad")))
        .groupBy("host")
        .agg((F.sum("good") / (F.sum("good") + F.sum("bad"))).alias("trust"))
    )
    by_trust = F.when(F.col("trust") < least_trust, "block").otherwise("allow")
    return (
        judged.drop("html").join(hosts, "host", "left")
        .withColumn("trust", F.coalesce("trust", F.lit(1.0)))
        .select(
            "page_id", "host", "path", F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", by_trust).alias("verdict"), "trust",
        )
    )
