"""URL filtering: rules first, then trust and distrust that spread over links between hosts.

Trust flows from trusted hosts along links (personalised PageRank); distrust
flows from blocked hosts against them, to hosts that link there.  Everything is
a DataFrame operation on counts per pair of hosts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.session import drop_work, staged, work_root

DAMPING = 0.85

# Spreading stops when less than this share of the seeds' weight is still on its way.
REMAINING = 0.01

LINK = r"(?i)<a\s[^<>]*?href\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s<>]+)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the next of ``/?#``, and what follows up to ``?`` or ``#``; else empty texts."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path``) that fits, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda x: len(x[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts with the number of pages that have them: ``source``, ``target``, ``weight``."""
    found = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lower_ascii))
    return pages.select(F.col("host").alias("source"), F.explode(found).alias("target")).where(
        "source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Spread the ``weight`` of ``side``, ``host`` seeds over ``side``, ``source``, ``target``, ``share`` links.

    Each round passes on ``DAMPING`` of what arrived in the last one; a host's
    score is all that ever arrived.  Rounds go on until little is left on either
    side, measured by its own seeds.  The result has ``side``, ``host``, ``score``.
    """
    def weights(df: DataFrame) -> dict[str, float]:
        return {r["side"]: r["all"] for r in df.groupBy("side").agg(F.sum("score").alias("all")).collect()}

    root = work_root(seeds.sparkSession, "spread")
    arrived = staged(seeds.select("side", "host", F.col("weight").alias("score")), "round0", root)
    rounds = [arrived]
    start = weights(arrived)
    while any(left > REMAINING * start[side] for side, left in weights(arrived).items()):
        moved = arrived.withColumnRenamed("host", "source").join(links, ["side", "source"])
        arrived = staged(moved.groupBy("side", F.col("target").alias("host")).agg(
            F.sum(F.col("score") * F.col("share") * DAMPING).alias("score")), f"round{len(rounds)}", root)
        rounds.append(arrived)
    every = rounds[0]
    for part in rounds[1:]:
        every = every.unionByName(part)
    total = staged(every.groupBy("side", "host").agg(F.sum("score").alias("score")), "scores", work_root(seeds.sparkSession, "host-scores"))
    drop_work(root)
    return total


def judge_urls(pages: DataFrame, rules: dict[str, str], trusted: tuple[str, ...] = (), blocked: tuple[str, ...] = (),
               least_distrust: float = 0.5) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``distrust``.

    The longest fitting rule decides.  Other pages are blocked if distrust makes
    up ``least_distrust`` or more of all that reached their host, and allowed
    otherwise, as are hosts that nothing reached.  Seeds are the hosts given and
    those where rules decide most pages.  A null URL or one without ``://`` has
    an empty host and path and is allowed; null HTML has no links.  Repeated
    rows are each judged; other columns are ignored.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    split = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = split.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled"))

    by_rule = ruled.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(F.col("ruled") == "allow").alias("good"), F.count_if(F.col("ruled") == "block").alias("bad"))
    named = F.when(F.col("host").isin(*blocked), "distrust").when(F.col("host").isin(*trusted), "trust")
    side = F.coalesce(named, F.when(F.col("bad") * 2 > F.col("n"), "distrust").when(F.col("good") * 2 > F.col("n"), "trust"))
    seeds = by_rule.select(side.alias("side"), "host", F.lit(1.0).alias("weight")).where("side is not null")

    links = staged(host_links(split), "links", work_root(pages.sparkSession, "host-links"))
    both = links.withColumn("side", F.lit("trust")).unionByName(links.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "weight", F.lit("distrust").alias("side")))
    out = both.groupBy("side", "source").agg(F.sum("weight").alias("total"))
    shares = both.join(out, ["side", "source"]).select("side", "source", "target", (F.col("weight") / F.col("total")).alias("share"))
    scores = spread(seeds, staged(shares, "shares", work_root(pages.sparkSession, "host-shares")))

    bad, all_ = F.sum(F.when(F.col("side") == "distrust", F.col("score")).otherwise(0.0)), F.sum("score")
    hosts = scores.groupBy("host").agg((bad / all_).alias("distrust"))
    method = F.when(F.col("distrust") >= least_distrust, "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "distrust")
