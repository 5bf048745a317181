"""Resolve "not modified" captures of a web crawl to the response that they confirm.

A crawler that is told a page has not changed stores no body. Each such revisit is matched to
the latest earlier full response for the same canonical URL, its validators are compared, and
the stored headers are updated with those that a "not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachewise.operators.materialize import materialize

#: Headers that describe the stored body or the connection; a revisit never changes them.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: str = "url") -> Column:
    """The URL without scheme, ``www.``, default port and fragment, its host in lower case and an
    empty path as ``/``."""
    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[wW]{3}\.)?([^/?#:]*)(?::(?:80|443)(?=[/?#]|$))?([^#]*)"
    host, rest = F.lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)
    full = F.concat(host, F.when(rest.startswith("/") | rest.startswith(":"), rest).otherwise(F.concat(F.lit("/"), rest)))
    return F.when(F.col(url).rlike(parts), full).otherwise(F.col(url))


def _lower_names(headers: str) -> Column:
    """The headers by lower-case name; of names that differ only in case, the first in sorted order."""
    pairs = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.transform(pairs, lambda e: F.lower(e["key"]))
    numbered = F.transform(pairs, lambda e, i: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value"), (i + 1).alias("at")))
    first = F.filter(numbered, lambda e: F.array_position(names, e["name"]) == e["at"])
    return F.map_from_entries(F.transform(first, lambda e: F.struct(e["name"], e["value"])))


def latest_response(captures: DataFrame) -> DataFrame:
    """``(record_id, refers_to, etag, last_modified, ...)``: an as-of join of revisits to full
    responses by ``url_key``.

    Captures are sorted by key and time over all tasks, so a URL that is captured very often is
    spread over several; what came last in earlier parts is carried into each, one row per part."""
    spark = captures.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = F.when(F.col("status") == 200, F.struct("record_id", "etag", "last_modified"))
    ordered = materialize(
        captures.withColumn("found", found).repartitionByRange(parts, "url_key", "fetched_at", "record_id")
        .withColumn("part", F.spark_partition_id())
    )
    own = Window.partitionBy("part", "url_key").orderBy("fetched_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = ordered.withColumn("latest", F.last("found", ignorenulls=True).over(own)).filter(F.col("status") == 304)
    ends = (
        ordered.filter(F.col("found").isNotNull()).groupBy("url_key", "part")
        .agg(F.max_by("found", F.struct("fetched_at", "record_id")).alias("found"))
    )
    every = ordered.select("url_key", "part").distinct().join(ends, ["url_key", "part"], "left")
    before = Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = every.withColumn("carried", F.last("found", ignorenulls=True).over(before)).filter(F.col("carried").isNotNull())
    return inside.join(carried.select("url_key", "part", "carried"), ["url_key", "part"], "left").select(
        "record_id", F.coalesce("latest", "carried").alias("response"),
        F.col("etag").alias("own_etag"), F.col("last_modified").alias("own_modified"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``(record_id, url, fetched_at, outcome, refers_to, headers, body)`` for every revisit.

    ``records`` has ``record_id`` (unique), ``url``, ``fetched_at``, ``status``, ``headers`` (a map) and
    ``body``; a status of 304 is a revisit, 200 a full response, others are ignored. Captures without
    a URL or time resolve nothing and are not resolved. ``outcome`` is ``resolved`` where the entity
    tags agree (weak ones too) or, without a pair of tags, the modification dates;
    ``changed`` where they differ; ``unverified`` where there is nothing to compare; and ``missing``
    without an earlier response. Only resolved and unverified revisits get headers and body."""
    named = records.select("record_id", "url", "fetched_at", "status", _lower_names("headers").alias("headers"))
    slim = named.select(
        "record_id", canonical_url().alias("url_key"), "fetched_at", "status",
        F.regexp_replace(F.col("headers")["etag"], "^W/", "").alias("etag"), F.col("headers")["last-modified"].alias("last_modified"),
    ).filter(F.col("url_key").isNotNull() & F.col("fetched_at").isNotNull() & F.col("status").isin(200, 304))
    answer = F.col("response")
    same = F.coalesce(F.col("own_etag") == answer["etag"], F.col("own_modified") == answer["last_modified"])
    matched = latest_response(slim).select(
        "record_id", answer["record_id"].alias("refers_to"),
        F.when(answer.isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified").alias("outcome"),
    )
    revisits = named.filter("status = 304").join(matched, "record_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("missing")))
    stored = records.filter("status = 200").select(
        F.col("record_id").alias("refers_to"), _lower_names("headers").alias("stored"), "body"
    )
    usable = F.col("outcome").isin("resolved", "unverified")
    fixed = F.array(*[F.lit(h) for h in FIXED_HEADERS])
    allowed = F.map_filter("headers", lambda k, _: ~F.array_contains(fixed, k))
    kept = F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys(allowed), k))
    return revisits.join(stored, "refers_to", "left").select(
        "record_id", "url", "fetched_at", "outcome", "refers_to",
        F.when(usable, F.map_concat(kept, allowed)).alias("headers"), F.when(usable, F.col("body")).alias("body"),
    )
