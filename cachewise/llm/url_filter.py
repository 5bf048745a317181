"""Judge URLs by lists of host and path rules held in Bloom filter cascades.

A Bloom filter of the listed keys also passes some keys that are not listed. Since every key
that the corpus can ask for is known, those are found and put in a second filter, the listed
keys that this one passes by mistake in a third, and so on until none is left. Going through
the levels then tells listed from unlisted keys without error and without a join.

A list is cut by hash into parts whose filters have a bounded size. Each part has its own cascade, and
the URLs pass through one part after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.llm.batches import mix
from cachewise.operators.materialize import materialize
from cachewise.shipping import ensure_importable
from cachewise.sources.tables import read_table

BITS_PER_KEY = 10
HASHES = 4
#: The largest first filter of a part of the list, as every task loads it.
MAX_FILTER_BYTES = 64 << 20
#: The place of a key in its URL's list of keys, if none is listed.
NOWHERE = np.iinfo(np.int32).max
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Top-level and language rules of a small web corpus: (host, path, verdict).
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def rule_keys(host: str, path: str, lengths: list[int]) -> Column:
    """Every key that could be a rule for the URL, longest first, and of two as long the one with
    the longer host: each parent domain with each start of the path of a length that rules have."""
    labels = F.split(F.col(host), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.struct(
        (-F.length(h) - n).alias("order"), (-F.length(h)).alias("host_order"), F.concat(h, F.substring(F.col(path), F.lit(1), n)).alias("key")
    ))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


class Cascade:
    """Bit arrays of the levels; an odd number of passed levels means listed."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    @staticmethod
    def positions(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
        first = mix(hashes.view(np.uint64) + np.array([level], np.uint64))
        second = mix(first) | np.uint64(1)
        return (first[:, None] + second[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(bits)

    def passes(self, hashes: np.ndarray, level: int) -> np.ndarray:
        bits = self.levels[level]
        at = self.positions(hashes, level, len(bits) * 8)
        return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        listed = np.zeros(len(hashes), bool)
        active = np.arange(len(hashes))
        for level in range(len(self.levels)):
            active = active[self.passes(hashes[active], level)]
            listed[active] = level % 2 == 0
        return listed


def bits_per_key(listed: int, others: int) -> int:
    """Bits for each listed key, enough that no more of the ``others`` pass by mistake than there are
    listed keys. So every level stays as small as the list, however many keys the corpus has."""
    return max(BITS_PER_KEY, math.ceil(HASHES * (others / max(listed, 1)) ** (1 / HASHES)))


def _level_bits(keys: DataFrame, level: int, bits: int) -> np.ndarray:
    """One level's filter: tasks set their keys' bits, and words of 64 bits are combined by position."""
    words = max(8, -(-bits // 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = Cascade.positions(batch.column("hash").to_numpy(), level, words * 64).ravel()
            word, inverse = np.unique((at >> np.uint64(6)).astype(np.int64), return_inverse=True)
            value = np.zeros(len(word), np.uint64)
            np.bitwise_or.at(value, inverse, np.uint64(1) << (at & np.uint64(63)))
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(value.view(np.int64))], names=["word", "value"])

    rows = keys.mapInArrow(run, "word long, value long").groupBy("word").agg(F.bit_or("value").alias("value")).toArrow()
    filled = np.zeros(words, "<i8")
    filled[rows["word"].to_numpy()] = rows["value"].to_numpy()
    return filled.view(np.uint8)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Levels for the ``hash`` values of ``listed`` that are exact for all of ``universe``. Both hold
    distinct values; the filters' size follows the number of listed keys (:func:`bits_per_key`)."""
    cascade = Cascade()
    inside, outside = listed, universe.join(listed, "hash", "left_anti")
    count, others = inside.count(), universe.count()
    while count:
        level = len(cascade.levels)
        cascade.levels.append(_level_bits(inside, level, count * bits_per_key(count, others)))

        def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(cascade.passes(batch.column("hash").to_numpy(), level)))

        passed = materialize(outside.mapInArrow(mistaken, "hash long"))
        inside, outside, count, others = passed, inside, passed.count(), count
    return cascade


def _judge(cascades: list[Cascade], part: int, parts: int):
    """Compare what was found so far (``place`` and ``listed_as``) with the first listed key of this part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            hashes = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            place = np.arange(len(hashes)) - np.searchsorted(owner, owner)
            here = np.flatnonzero(hashes % parts == part)
            best = batch.column("place").to_numpy()
            verdict = batch.column("listed_as").to_numpy()
            for k, cascade in enumerate(cascades):
                hit = here[cascade.contains(hashes[here])][::-1]  # the first of a row is set last
                found = np.full(batch.num_rows, NOWHERE, np.int32)
                found[owner[hit]] = place[hit]
                verdict = np.where(found < best, np.int32(k), verdict)
                best = np.minimum(best, found)
            yield batch.set_column(batch.num_columns - 2, "place", pa.array(best)).set_column(
                batch.num_columns - 1, "listed_as", pa.array(verdict)
            )

    return run


def judge_urls(
    pages: DataFrame, rules: DataFrame, *, otherwise: str = "allow", max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` ``(host, path, verdict)`` fit their host and its subdomains where the URL's path starts
    with theirs; the longest fitting rule wins, and a repeated rule counts once with its smallest
    verdict. Without a rule, ``rule`` is null and the verdict ``otherwise``: the URL is not listed.
    Null URLs and URLs without ``://`` have an empty host and path. Other columns are ignored."""
    ensure_importable(pages.sparkSession)
    known = (
        rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(F.concat("host", "path").alias("key"), F.length("path").alias("length")).agg(F.min("verdict").alias("verdict"))
    )
    known = materialize(known.withColumn("hash", F.xxhash64("key")))
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())
    host, path = host_and_path()
    asked = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("keys", rule_keys("host", "path", lengths) if lengths else F.array().cast("array<string>"))
    )
    universe = materialize(asked.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("hash")).distinct())
    verdicts = sorted(r[0] for r in known.select("verdict").distinct().collect())
    size = known.count()
    parts = max(1, -(-size * bits_per_key(size, universe.count()) // (max_filter_bytes * 8)))
    judged = asked.withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k))).withColumns(
        {"place": F.lit(int(NOWHERE)), "listed_as": F.lit(-1)}
    )
    for part in range(parts):
        inside = F.pmod("hash", F.lit(parts)) == part
        cascades = [
            build_cascade(known.filter(inside & (F.col("verdict") == v)).select("hash").distinct(), universe.filter(inside))
            for v in verdicts
        ]
        judged = judged.mapInArrow(_judge(cascades, part, parts), judged.schema)
        if part + 1 < parts:  # no task has the filters of two parts in memory
            judged = materialize(judged)
    named = F.get(F.array(*[F.lit(v) for v in verdicts]).cast("array<string>"), F.col("listed_as"))
    return judged.select(
        "page_id", "host", "path", F.get("keys", "place").alias("rule"), F.coalesce(named, F.lit(otherwise)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
