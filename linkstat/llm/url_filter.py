"""Allow and block decisions for page addresses.

``listed_keys`` tells listed from unlisted keys by a cascade of Bloom
filters.  The first filter holds the listed keys.  The second holds the
unlisted keys of the corpus that the first lets through, the third the
listed keys that the second lets through, and so on until none is left.
Since every key of the corpus took part, the cascade is exact for them, and
rows are judged by looking up bits, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstat.llm.words import UPPER
from linkstat.sources.sinks import materialize

#: Bits for each key of a filter, and bits set for it.
BITS_PER_KEY, HASHES = 8, 4
#: Keys that one cascade takes; longer lists are dealt among several.
MAX_KEYS = 20_000_000


@dataclass(frozen=True)
class Rule:
    """A decision for a host with its subdomains, and for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Lower-case host of an address; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of an address as it is written; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_page(url: Column) -> Column:
    """Host, path and query of an address, which together name a page; empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(url_host(url), F.coalesce(rest, F.lit("")))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _places(key: Column, level: int, size: int) -> list[Column]:
    """Bit numbers of a key in the filter of ``level``, which has ``size`` 64-bit words."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size * 64)) for i in range(HASHES)]


class BloomFilter:
    """Bits of a set of keys in a table of one row, read as a constant by every task."""

    def __init__(self, keys: DataFrame, level: int, count: int):
        self.level, self.size = level, count * BITS_PER_KEY // 64 + 1
        bits = keys.select(F.explode(F.array(*_places(F.col("key"), level, self.size))).alias("at"))
        words = bits.select(F.expr("at div 64").alias("word"),
                            F.expr("shiftleft(1L, CAST(at % 64 AS INT))").alias("bit"))
        blank = keys.sparkSession.range(self.size).select(F.col("id").alias("word"),
                                                          F.lit(0).cast("long").alias("bit"))
        full = words.union(blank).groupBy("word").agg(F.bit_or("bit").alias("bits"))
        self.table = materialize(
            full.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")),
            "bloom-filter")

    def may_hold(self, key: Column) -> Column:
        """True for every key of the filter, and for a few others."""
        held = F.lit(True)
        for at in _places(key, self.level, self.size):
            word = F.get(self.table.scalar(), F.shiftright(at, 6).cast("int"))
            held = held & (F.getbit(word, (at % 64).cast("int")) == 1)
        return held


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the keys of ``listed`` from all other keys of ``universe``.

    Both have one column ``key`` without repeats or nulls.  Only keys that
    the first filter lets through are joined with the list.
    """
    inside, outside = listed, universe
    levels: list[BloomFilter] = []
    count = inside.count()
    while count:
        levels.append(BloomFilter(inside, len(levels), count))
        passed = outside.where(levels[-1].may_hold(F.col("key")))
        if len(levels) == 1:
            passed = passed.join(listed, "key", "left_anti")
        inside, outside = materialize(passed, "bloom-passed"), inside
        count = inside.count()
    return levels


def is_listed(levels: list[BloomFilter], key: Column) -> Column:
    """Whether a key of the universe is listed: the first filter without it decides."""
    listed = F.lit(len(levels) % 2 == 1)
    for i, level in reversed([*enumerate(levels)]):
        listed = F.when(level.may_hold(key), listed).otherwise(F.lit(i % 2 == 1))
    return listed


def flag_listed(df: DataFrame, key: Column, listed: DataFrame, name: str = "listed",
                max_keys: int = MAX_KEYS) -> DataFrame:
    """Add column ``name``: whether the row's key is among those of ``listed``.

    ``listed`` has one column of keys, repeats and nulls allowed; a null key
    is never listed.  A filter is held whole by every task, so lists of more
    than ``max_keys`` keys are dealt by hash among several cascades.  All
    rows and columns stay; a column ``name`` is replaced.
    """
    wanted = materialize(listed.toDF("key").dropna().distinct(), "listed-keys")
    universe = materialize(df.select(key.alias("key")).dropna().distinct(), "all-keys")
    parts = max(1, -(-wanted.count() // max_keys))
    part = F.pmod(F.xxhash64(F.lit(-1), F.col("key")), F.lit(parts))
    flag = F.lit(False)
    for i in range(parts):
        levels = build_cascade(wanted.where(part == i), universe.where(part == i))
        own = F.pmod(F.xxhash64(F.lit(-1), key), F.lit(parts)) == i
        flag = F.when(own, is_listed(levels, key)).otherwise(flag)
    return df.withColumn(name, key.isNotNull() & flag)
