"""URL filtering by rules and an exact Bloom filter cascade.

``HostFilter`` answers whether a host is on a block list without a join per page. A plain
Bloom filter errs now and then, but the corpus's hosts are all known beforehand. So the
first level encodes the listed hosts, the second those unlisted hosts that pass the first,
the third the listed ones that pass the second, and so on until nothing passes wrongly.
For every host of the corpus the cascade is then exact, at a few bits a host.

Bits are computed and combined by Spark; the driver gets finished bit words. Their number
is bounded: more hosts than ``MOST_KEYS`` are split by hash over several cascades, which
are applied one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.tables import kept, read_table

#: (host, path, verdict). A rule holds for its host and all subdomains, and for paths that start with its own.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Words that put a host on the list when one stands between its dots and hyphens, by category.
LISTED_WORDS = {
    "advertising and tracking": ("ad", "ads", "adclick", "adserver", "adservice", "adtech", "adtracker", "advertising", "doubleclick", "google-analytics", "popads", "popunder", "telemetry", "web-tracker"),
    "spam": ("spam", "spammer", "backlinks", "link-farm", "linkfarm", "free-followers"),
    "adult": ("adult", "xxx", "porn", "porno", "camgirls", "escorts", "hentai", "nudes", "sexcams"),
    "gambling": ("casino", "casinos", "bets", "betting", "gambling", "jackpot", "poker", "roulette", "slots", "sportsbook"),
    "pharmacy": ("pills", "cialis", "levitra", "viagra", "meds", "canadian-pharmacy", "cheap-pharmacy", "online-pharmacy"),
    "loans": ("loans", "payday", "fast-cash", "quick-cash", "quick-loan"),
    "counterfeits": ("replica", "replicas"),
}
#: Names of honest hosts that hold such a word.
HONEST_NAMES = ("adult-care", "adult-education", "adult-learning", "adult-literacy", "anti-spam", "stop-spam")

BITS_PER_KEY, HASHES = 8, 5
#: Hosts in one cascade. Its levels take about two bytes a host, 100 MB at most.
MOST_KEYS = 50_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lowered; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, ties to the longer host; null if none does."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        best = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def _hashes(key: Column) -> list[Column]:
    """62 and 31 random bits of a key; sums of the first and small multiples of the second fit into 63."""
    return [F.shiftrightunsigned(F.xxhash64(key), 2).alias("h0"), F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 33).alias("h1")]


def _places(words: int, level: int) -> int:
    """Bit places in use: another number on each level, or two keys could share their places on all small ones."""
    return words * 64 - 2 * level - 1


def _level(keys: DataFrame, level: int) -> np.ndarray:
    """Bloom filter words of ``keys`` (h0, h1); each level has its own bit places."""
    words = max(2, -(-keys.count() * BITS_PER_KEY // 64))
    places = F.array(*[(F.col("h0") + F.lit(i) * F.col("h1")) % F.lit(_places(words, level)) for i in range(HASHES)])
    bits = keys.select(F.explode(places).alias("bit")).groupBy((F.col("bit") / 64).cast("long").alias("word"))
    table = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas()
    out = np.zeros(words, np.int64)
    out[table["word"].to_numpy(np.int64)] = table["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def _inside(words: np.ndarray, level: int, h0: np.ndarray, h1: np.ndarray) -> np.ndarray:
    found = np.ones(len(h0), bool)
    for i in range(HASHES):
        bit = (h0 + np.int64(i) * h1) % np.int64(_places(len(words), level))
        found &= ((words[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)
    return found


def _listed(levels: list[np.ndarray]):
    """Function of (h0, h1): whether the first level that doesn't hold a key is an odd one."""

    @F.pandas_udf("boolean")
    def listed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            h0, h1 = a.to_numpy(), b.to_numpy()
            first, inside = np.zeros(len(h0), np.int64), np.ones(len(h0), bool)
            for level, words in enumerate(levels):
                inside &= _inside(words, level, h0, h1)
                first += inside
            yield pd.Series(first % 2 == 1)

    return listed


class HostFilter:
    """Exact membership of a corpus's keys in a list.

    ``universe`` has a row for every key that will ever be asked (column key, repeats allowed)
    and whether it is listed. Keys outside the universe get a guess."""

    def __init__(self, universe: DataFrame, most_keys: int = MOST_KEYS) -> None:
        keys = kept(universe.groupBy("key").agg(F.max("listed").alias("listed")).select(*_hashes(F.col("key")), "listed"), "filter-keys")
        self.cascades = max(1, -(-keys.count() // most_keys))
        self.levels = [self._build(keys.where(self._cascade() == i)) for i in range(self.cascades)]

    def _cascade(self) -> Column:
        return F.pmod(F.shiftright("h0", 40), F.lit(self.cascades))

    @staticmethod
    def _build(keys: DataFrame) -> list[np.ndarray]:
        encoded, others = keys.where("listed"), keys.where(~F.col("listed"))
        levels: list[np.ndarray] = []
        while not encoded.isEmpty():
            level = len(levels)
            levels.append(_level(encoded, level))
            passes = _passes(levels[-1], level)
            encoded, others = kept(others.where(passes("h0", "h1")), "false-positives"), encoded
        return levels

    def mark(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """``df`` with a boolean column: whether ``key`` is listed."""
        hashed = df.select("*", *_hashes(key))
        parts = [hashed.where(self._cascade() == i) if self.cascades > 1 else hashed for i in range(self.cascades)]
        marked = [part.withColumn(name, _listed(levels)("h0", "h1") if levels else F.lit(False)) for part, levels in zip(parts, self.levels, strict=True)]
        out = marked[0]
        for part in marked[1:]:
            out = out.unionByName(part)
        return out.drop("h0", "h1")


def _passes(words: np.ndarray, level: int):
    @F.pandas_udf("boolean")
    def passes(h0: pd.Series, h1: pd.Series) -> pd.Series:
        return pd.Series(_inside(words, level, h0.to_numpy(), h1.to_numpy()))

    return passes


def junk_name(host: Column) -> Column:
    """Whether a word of ``LISTED_WORDS`` stands in the host's name."""
    words = "|".join(word for category in LISTED_WORDS.values() for word in category)
    return F.regexp_replace(host, "|".join(HONEST_NAMES), "_").rlike(rf"(^|[.-])({words})([.-]|$)")


def _on_list(hosts: DataFrame, block_list: DataFrame) -> DataFrame:
    """``hosts`` (key) with ``listed``: whether the table holds the host or a domain above it."""
    labels = F.split("key", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    entries = block_list.select(F.translate("host", _UPPER, _LOWER).alias("domain")).where(F.col("domain") != "")
    hits = hosts.select("key", F.explode(domains).alias("domain")).join(entries, "domain", "left_semi").select("key").distinct()
    return hosts.join(hits.withColumn("listed", F.lit(True)), "key", "left")


def judge_urls(df: DataFrame, listed: Column | DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) per row: the longest rule decides, else the block list.

    ``listed`` is a table of blocked hosts (column ``host``), which covers their subdomains, or a
    condition on the column ``key``, a host, that says whether the list has it. URLs that are null or have no ``://`` have an empty host, which no rule fits; it is listed only if
    ``listed`` says so. Repeated rows stay repeated."""
    pages = df.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    hosts = pages.select(F.col("host").alias("key")).distinct()
    hosts = _on_list(hosts, listed) if isinstance(listed, DataFrame) else hosts.withColumn("listed", listed)
    hosts = hosts.withColumn("listed", F.coalesce("listed", F.lit(False)))
    marked = HostFilter(hosts).mark(pages.withColumn("match", matching_rule(F.col("host"), F.col("path"))), F.col("host"), "listed")
    verdict = F.coalesce(F.col("match.verdict"), F.when(F.col("listed"), "block").otherwise("allow"))
    return marked.select(id_col, "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL: host, path, the rule that fits and the verdict."""
    return judge_urls(read_table(spark, base_dir, "pages"), junk_name(F.col("key")))
