"""Judging URLs by rules for hosts and paths, with a blocked Bloom filter.

A rule names a host, with all its subdomains, and the beginning of a path. Each
URL has a few canonical keys that a rule could have: its host and the domains
above it, with the beginnings of its path that are as long as some rule's. A
blocked Bloom filter of the rules (one 64-bit word per block, so a key is one
lookup) passes the keys that may be listed; an exact join with the rules drops
the false ones, and the longest rule left decides.

Everything runs on built-in functions. The filter's size is bounded, so it is
broadcast whatever the length of the list; past that bound it only passes more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources.scratch import materialize

MOST_BLOCKS = 1 << 20  # 64-bit words of the filter: at most 16 MB with their numbers
RULES_PER_BLOCK = 6
PROBES = 4


def url_host(url: Column | str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowered; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column | str, path: Column | str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks))


def _bits(host: Column | str, path: Column | str) -> Column:
    """The bits of a key in its block's word."""
    word = F.lit(0).cast("long")
    for i in range(PROBES):
        place = F.pmod(F.shiftright(F.xxhash64(path, host), 6 * i), F.lit(64)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return word


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (page_id, url; other columns are ignored).

    ``rules`` has ``host``, ``path`` (the beginning a path must have) and
    ``verdict``. A rule fits its host and all subdomains; the longest fitting
    rule wins, host before path, and of equal ones the verdict first by name.
    Returns page_id, host, path, ``rule`` (host and path of the rule, or null)
    and ``verdict`` (the rule's, or ``otherwise`` where none fits). A null or
    malformed url has an empty host and path and fits no rule. Repeated rows
    are judged each; an empty table gives an empty table.
    """
    rules = rules.dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    listed = rules.count()
    blocks = 1
    while blocks < min(MOST_BLOCKS, listed / RULES_PER_BLOCK):
        blocks *= 2
    words = rules.groupBy(_block("host", "path", blocks).alias("block")).agg(F.bit_or(_bits("host", "path")).alias("word"))
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("path"))).alias("n")).first()["n"]
    urls = pages.select("url").filter(F.contains("url", F.lit("://"))).distinct()
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = (urls.select("url", url_host("url").alias("host"), url_path("url").alias("path"))
            .select("url", "path", F.explode(hosts).alias("host"), starts.alias("starts"))
            .select("url", "host", "path", F.explode("starts").alias("n"))
            .select("url", "host", F.substring("path", F.lit(1), F.col("n")).alias("path")))
    possible = (keys.withColumn("block", _block("host", "path", blocks)).join(F.broadcast(words), "block")
                .filter(F.col("word").bitwiseAND(_bits("host", "path")) == _bits("host", "path")))
    rank = F.struct(F.length("host").alias("h"), F.length("path").alias("p"), "host", "path", "verdict")
    found = materialize(possible.select("url", "host", "path").join(rules, ["host", "path"])
                        .groupBy("url").agg(F.max(rank).alias("best")), "judged-urls")
    # Urls that no rule can fit get keys of their own, so that nulls don't meet in one task.
    key = F.when(F.contains("url", F.lit("://")), F.col("url")).otherwise(F.concat(F.lit("#"), F.xxhash64("page_id").cast("string")))
    return (pages.select("page_id", "url", key.alias("key")).join(found.withColumnRenamed("url", "key"), "key", "left")
            .select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                    F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
