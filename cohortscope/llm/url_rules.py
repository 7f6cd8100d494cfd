"""URL filters: a few ordered rules, then a blocklist held as a cascade of Bloom filters.

The list may name any number of domains; each covers its subdomains.  Joining every page
to it would move every page.  Instead the first filter holds the listed domains; the
second the corpus's unlisted domains that the first wrongly accepts; the third the listed
ones that the second wrongly accepts, and so on until a level accepts none wrongly.  Over
the domains of the corpus, which the levels were built from, the answer is exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import stored, table

#: (action, host, start of the path); a rule holds for its host and all subdomains.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Parts of host names, between dots and hyphens, that mark link farms, gambling and the like.
SUSPECT_PARTS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx")
BITS_PER_KEY, PROBES = 10, 5
#: Keys of the largest level: 5 MB of filter, sent with each task.
MOST_KEYS = 4_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null and where there is no ``://``."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, form, 1), upper, upper.lower()), F.regexp_extract(url, form, 2)


def domains(host: Column) -> Column:
    """The host and all its parent domains; none for an empty host."""
    labels = F.split(host, r"\.")
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.transform(labels, lambda x, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))


def _probes(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * PROBES + i)), F.lit(size)) for i in range(PROBES)]


def _filter(keys: DataFrame, level: int, size: int) -> bytearray:
    """The filter's bytes, gathered from one row per byte that isn't 0."""
    bits = keys.select(F.explode(F.array(*_probes(F.col("key"), level, size))).alias("bit"))
    rows = bits.groupBy((F.col("bit") / 8).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("bit") % 8).cast("int"))).alias("value"))
    out = bytearray((size + 7) // 8)
    for row in rows.toLocalIterator():
        out[row["at"]] = row["value"]
    return out


def _inside(key: Column, level: int, size: int, held: bytearray) -> Column:
    def bit(at: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.lit(held), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.call_function("getbit", byte, (at % 8).cast("int")) == 1

    return reduce(Column.__and__, [bit(p) for p in _probes(key, level, size)])


class Cascade:
    """Exact membership of the keys of ``universe`` (key string, listed boolean) in its listed ones."""

    def __init__(self, universe: DataFrame):
        self.levels: list[tuple[int, bytearray]] = []
        wrong = {True: universe.where("listed").select("key"), False: universe.where("not listed").select("key")}
        kind, n = True, universe.where("listed").count()
        while n:
            level, size = len(self.levels), max(64, n * BITS_PER_KEY)
            held = _filter(wrong[kind], level, size)
            self.levels.append((size, held))
            kind = not kind
            wrong[kind] = wrong[kind].where(_inside(F.col("key"), level, size, held))
            n = wrong[kind].count()

    def contains(self, key: Column) -> Column:
        out = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            out = F.when(_inside(key, level, *self.levels[level]), out).otherwise(F.lit(level % 2 == 1))
        return out


def _rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits, as a struct of action and text, or null."""
    out = F.lit(None)
    for action, of, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(action).alias("action"), F.lit(of + start).alias("rule"))).otherwise(out)
    return out


def judged(pages: DataFrame, listed: DataFrame, rules=RULES, most_keys: int = MOST_KEYS) -> DataFrame:
    """``pages`` (with ``url``) with host, path, rule and verdict.

    ``listed``: a column ``key`` of blocked domains; nulls and repetitions are ignored.  The
    verdict is the longest fitting rule's, else block for hosts whose own or parent domain is
    listed, else allow.  A list with more than ``most_keys`` domains of the corpus is too large
    to send with each task; distinct hosts are then joined with it instead.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    hosts = split.select("host").distinct()
    keys = hosts.select("host", F.explode(domains(F.col("host"))).alias("key"))
    blocked = listed.select("key").where("key is not null").distinct().withColumn("listed", F.lit(True))
    universe = stored(keys.select("key").distinct().join(blocked, "key", "left").fillna(False, ["listed"]), "url-keys")
    if universe.where("listed").count() <= most_keys:
        cascade = Cascade(universe)
        found = F.exists(domains(F.col("host")), cascade.contains)
    else:
        split = split.join(keys.join(blocked, "key").select("host").distinct().withColumn("found", F.lit(True)),
                           "host", "left")
        found = F.coalesce("found", F.lit(False))
    own = split.withColumn("own", _rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("own.action"), F.when(found, "block").otherwise("allow"))
    return own.withColumns({"rule": F.col("own.rule"), "verdict": verdict}).drop("own", "found")


def suspect_domains(pages: DataFrame, parts=SUSPECT_PARTS) -> DataFrame:
    """The hosts of ``pages`` whose name has one of ``parts`` between dots and hyphens, as ``key``."""
    host, _ = host_and_path(F.col("url"))
    return (pages.select(host.alias("key")).distinct()
            .where(F.arrays_overlap(F.split("key", r"[.-]"), F.array(*map(F.lit, parts)))))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judged(pages, suspect_domains(pages)).select("page_id", "host", "path", "rule", "verdict")
