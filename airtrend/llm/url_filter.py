"""Judge urls by host and path rules with a cascade of Bloom filters.

A Bloom filter of the listed keys wrongly accepts some others. All keys that the
corpus can ask for are known, so the wrongly accepted ones are put into a second
filter, the listed keys that this one wrongly accepts into a third, and so on
until none is left. The cascade then answers exactly for every key of the corpus,
from a few bits per listed key and without a join.
"""

from __future__ import annotations

from math import ceil, log, log2
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrend.llm.storage import stored

#: Longs of a filter that one task puts together, half a megabyte.
PART = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path after it; both empty for a null url or one without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], ascii_uppercase, ascii_lowercase), parts[1]


def url_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every key under which a url can be listed: its last host labels with each path up to a slash.

    ``labels`` and ``depth`` are the most that any listed key has.
    """
    names, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), "."))
    upto = F.least(F.size(steps) - 1, F.lit(depth))
    paths = F.transform(F.sequence(F.lit(0), upto), lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


class BloomLevel:
    """One filter, as an array of longs that expressions hold as a constant.

    It is made to accept at most a quarter as many of the ``others`` as it holds
    keys. So it grows with the keys put in, and only with the logarithm of the
    others: ten thousand keys among ten billion need 40 kilobytes.
    """

    def __init__(self, keys: DataFrame, n: int, others: int, level: int):
        self.level, self.hashes = level, 2 + max(0, ceil(log2(max(others, 1) / n)))
        words = ceil(n * self.hashes / log(2) / 64)
        self.bits = 64 * words
        at = keys.select(F.explode(F.transform(self.rounds(), lambda i: self.position(F.col("key"), i))).alias("at"))
        set_bits = at.select(F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("own"))
        filled = set_bits.union(keys.sparkSession.range(words).select("id", F.lit(0).cast("long"))).groupBy("word").agg(F.bit_or("own").alias("own"))
        in_order = F.transform(F.sort_array(F.collect_list(F.struct("word", "own"))), lambda x: x["own"].cast("string"))
        parts = filled.groupBy(F.floor(F.col("word") / PART).alias("part")).agg(F.array_join(in_order, ",").alias("words"))
        self.words = ",".join(row["words"] for row in parts.orderBy("part").collect())

    def rounds(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def position(self, key: Column, i: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.level), i), F.lit(self.bits))

    def accepts(self, key: Column) -> Column:
        """Whether all bits of a key are set; the first one that is not ends the search."""
        bits = F.split(F.lit(self.words), ",").cast("array<long>")

        def is_set(at: Column) -> Column:
            return F.getbit(F.get(bits, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1

        return F.forall(self.rounds(), lambda i: is_set(self.position(key, i)))


class Cascade:
    """Exact membership of ``listed`` keys for every key in ``universe``.

    Both have a column ``key``; repeated keys count once.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        marked = (universe.select("key", F.lit(False).alias("listed"), F.lit(True).alias("asked"))
                  .union(listed.select("key", F.lit(True), F.lit(False)))
                  .groupBy("key").agg(F.max("listed").alias("listed"), F.max("asked").alias("asked")))
        marked = stored(marked.where("asked").select("key", "listed"), "keys")
        sides = {own: marked.where(F.col("listed") == own) for own in (True, False)}
        n = {own: sides[own].count() for own in sides}
        self.levels: list[BloomLevel] = []
        side = True
        while n[side]:
            self.levels.append(BloomLevel(sides[side], n[side], n[not side], len(self.levels)))
            side = not side
            sides[side] = stored(sides[side].where(self.levels[-1].accepts(F.col("key"))), "accepted")
            n[side] = sides[side].count()

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.accepts(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_sites: DataFrame) -> DataFrame:
    """Host, path, rule and verdict for each of ``pages`` (page_id, url).

    ``rules`` has a column ``key``, a host and the start of a path such as
    ``example.com/en/``, and a ``verdict``, allow or block. The longest rule whose
    host and path fit decides; of equally long ones the first in the alphabet, and
    block where one rule has both verdicts. Where none fits, ``rule`` is null, and a
    url is blocked if its host or a parent of it is a ``key`` of ``blocked_sites``.
    Urls that are null or have no ``://`` have an empty host and path and are
    allowed. Null keys fit nothing; empty lists allow everything.
    """
    every = rules.select("key").union(blocked_sites.select("key"))
    slashes = F.length("key") - F.length(F.translate("key", "/", ""))
    most = every.agg(F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))), F.max(slashes)).first()
    labels, depth = (value or 1 for value in most)
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("keys", url_keys(F.col("host"), F.col("path"), labels, depth))
    universe = stored(keyed.select(F.explode("keys").alias("key")).distinct(), "universe")
    allowed, blocked = (Cascade(rules.where(F.col("verdict") == verdict), universe) for verdict in ("allow", "block"))
    sites = Cascade(blocked_sites, universe)

    def longest(cascade: Cascade) -> Column:
        fits = F.filter("keys", cascade.holds)
        return F.array_min(F.transform(fits, lambda k: F.struct((-F.length(k)).alias("length"), k.alias("key"))))

    found = keyed.select("page_id", "host", "path", longest(allowed).alias("allow"), longest(blocked).alias("block"),
                         F.exists("keys", sites.holds).alias("site"))
    best = F.least("allow", "block")
    stopped = F.when(best.isNull(), F.col("site")).otherwise(best.eqNullSafe(F.col("block")))
    return found.select("page_id", "host", "path", best["key"].alias("rule"), F.when(stopped, "block").otherwise("allow").alias("verdict"))
