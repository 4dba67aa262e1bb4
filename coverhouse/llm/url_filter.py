"""Allow or block page addresses with host rules and a Bloom filter cascade.

The cascade answers "is this key listed?" without a join and without error for
every key of a known universe. Its first filter holds the listed keys; the
second holds the unlisted keys that the first lets through by chance; the third
holds the listed keys that the second lets through, and so on until nothing is
let through. The level at which a key first misses tells which side it is on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverhouse.llm.bloom import MAX_KEYS, BloomFilter

#: (allow or block, host, start of the path). The longest fitting rule decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Host labels of spam, gambling and tracking sites.
LISTED_LABELS = ("ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def url_host(url: Column) -> Column:
    """Host of an address: what follows the first ``://`` up to ``/``, ``?`` or
    ``#``, with A-Z lower-cased; empty for null or an address without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of an address: what follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """(rule text, verdict) of the longest rule that fits; nulls if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


@dataclass(frozen=True)
class Cascade:
    """Bloom filters that hold listed and unlisted keys in turn."""

    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed; false for null."""
        out = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            out = F.when(self.levels[level].passes(key), out).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(key.isNotNull() & out, F.lit(False))


def build_cascade(universe: DataFrame) -> Cascade | None:
    """Cascade over a universe of distinct keys: columns ``key`` and ``listed``.

    Null keys are left out. Returns None if a level would hold more than
    MAX_KEYS keys; callers then join on the key instead.
    """
    universe = universe.where(F.col("key").isNotNull()).select("key", "listed")
    levels: list[BloomFilter] = []
    rest = universe
    while True:
        side = rest.where(F.col("listed") == F.lit(len(levels) % 2 == 0))
        n = side.count()
        if n > MAX_KEYS:
            return None
        if not n:
            return Cascade(tuple(levels))
        levels.append(BloomFilter.of(side, n, seed=len(levels)))
        # The side just stored passes its own filter; of the other, what passes by chance.
        rest = rest.where(levels[-1].passes(F.col("key")))


def judge_urls(pages: DataFrame, rules=RULES, labels=LISTED_LABELS) -> DataFrame:
    """Host, path, fitting rule and verdict of every page address.

    A rule decides where one fits. Elsewhere a page is blocked if its host is
    listed, that is if one of the host's labels is in ``labels``. A null or
    broken address has an empty host, which is never listed. Repeated rows and
    keys give repeated results; other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = parts.select(F.col("host").alias("key")).distinct().withColumn(
        "listed", F.arrays_overlap(F.split("key", r"\."), F.array(*map(F.lit, labels))))
    hosts = hosts.checkpoint()
    cascade = build_cascade(hosts)
    if cascade:
        on_list = cascade.holds(F.col("host"))
    else:
        parts = parts.join(hosts.where("listed").withColumnRenamed("key", "host"), "host", "left")
        on_list = F.coalesce("listed", F.lit(False))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(on_list, "block").otherwise("allow")).alias("verdict"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page address of the corpus."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
