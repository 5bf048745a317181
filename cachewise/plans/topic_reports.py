"""Queries over the posting topic itself: decoding, keys, delivery audits and demand.

Every function takes ``(spark, folder)``; see :mod:`cachewise.plans.context`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cachewise.functions.keys import norm_title, utc_day
from cachewise.functions.records import (
    MAX_RECORD_BYTES,
    POSTING_FIELDS,
    STATUS_MALFORMED,
    encode_posting,
    record_bytes,
)
from cachewise.operators.cache import live_entries
from cachewise.operators.materialize import scratch_path
from cachewise.plans import context
from cachewise.sources import tables


# Reference SQL (DuckDB, with each table registered as a view under its name) for the
# queries that need no payload decoding.
DUPLICATE_MESSAGES_SQL = """
SELECT msg_seq, count(*)::BIGINT AS copies
FROM job_messages
GROUP BY msg_seq
HAVING count(*) >= 2
"""

DEDUP_MESSAGES_SQL = """
SELECT DISTINCT ON (msg_seq) msg_seq, topic_partition, msg_offset, msg_key, payload, produced_at
FROM job_messages
"""

OFFSET_GAP_AUDIT_SQL = """
SELECT topic_partition,
       min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset,
       count(DISTINCT msg_offset)::BIGINT AS present,
       (max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset))::BIGINT AS missing
FROM job_messages
GROUP BY topic_partition
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_seq) msg_seq, topic_partition, produced_at FROM job_messages),
w AS (
  SELECT *, max(produced_at) OVER (
    PARTITION BY topic_partition ORDER BY msg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS prior
  FROM m
)
SELECT msg_seq, topic_partition, produced_at, (epoch_us(prior) - epoch_us(produced_at))::BIGINT AS lag_us
FROM w
WHERE produced_at < prior
"""

SKIP_OVERSIZED_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_seq) msg_seq, msg_key, payload FROM job_messages)
SELECT msg_seq, (coalesce(strlen(msg_key), 0) + coalesce(strlen(payload), 0))::BIGINT AS total_bytes
FROM m
WHERE coalesce(strlen(msg_key), 0) + coalesce(strlen(payload), 0) > 1048576
"""


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message with its decode status and typed fields."""
    return context.decoded(spark, folder).select("msg_seq", "status", *POSTING_FIELDS)


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded posting re-keyed by company, ``_`` and title."""
    return context.keyed(spark, folder).select("msg_seq", "cache_key")


def url_request_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded posting's URL and service request id."""
    return context.keyed(spark, folder).select("msg_seq", "url", "request_id")


def skip_malformed(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Messages whose payload is not a valid posting, with the text as delivered, written
    to a quarantine table; every other message passes on."""
    target = quarantine_dir or scratch_path(spark, "quarantine")
    (
        context.decoded(spark, folder, "produced_at")
        .filter(F.col("status") == STATUS_MALFORMED)
        .select("msg_seq", "payload", "produced_at")
        .write.mode("overwrite")
        .parquet(target)
    )
    return spark.read.parquet(target)


def skip_oversized(
    spark: SparkSession, folder: str, max_bytes: int = MAX_RECORD_BYTES, rejects_dir: str | None = None
) -> DataFrame:
    """Messages whose key plus payload exceed the producer's record limit, listed in a
    rejects table with reason ``oversized``."""
    m = context.messages(spark, folder, "msg_key", "payload")
    size = record_bytes(F.col("msg_key"), F.col("payload"))
    target = rejects_dir or scratch_path(spark, "oversized-rejects")
    (
        m.select("msg_seq", size.alias("total_bytes"), F.lit("oversized").alias("reason"))
        .filter(F.col("total_bytes") > F.lit(max_bytes))
        .write.mode("overwrite")
        .parquet(target)
    )
    return spark.read.parquet(target).select("msg_seq", "total_bytes")


def dedup_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The posting topic with replayed copies removed, written as a table."""
    target = out_dir or scratch_path(spark, "dedup-messages")
    context.messages(spark, folder).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence numbers delivered more than once, with their number of copies."""
    raw = tables.read_table(spark, folder, "job_messages").select("msg_seq")
    return (
        raw.groupBy("msg_seq")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Posting uuids delivered in several messages."""
    k = context.keyed(spark, folder).filter(F.col("uuid").isNotNull())
    return (
        k.groupBy("uuid")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("messages"),
            F.min("msg_seq").alias("first_seq"),
            F.max("msg_seq").alias("last_seq"),
            F.countDistinct("cache_key").cast("bigint").alias("keys"),
        )
        .filter(F.col("messages") >= 2)
    )


def late_messages(spark: SparkSession, folder: str, chunk: int = 1_000_000) -> DataFrame:
    """Messages produced earlier than some message before them in the same partition.

    The running maximum of ``produced_at`` in ``msg_seq`` order is a prefix scan done in
    two levels, so a topic partition holding a third of the topic never sits in one task:
    messages are cut into chunks of ``chunk`` consecutive sequence numbers; each chunk's
    maximum is an aggregate, a running maximum over the (few) chunks gives what came before
    each chunk, and a window inside each chunk (at most ``chunk`` rows) finishes the scan."""
    m = context.messages(spark, folder, "topic_partition", "produced_at").withColumn(
        "_chunk", F.floor(F.col("msg_seq") / F.lit(chunk))
    )
    before_chunk = (
        m.groupBy("topic_partition", "_chunk")
        .agg(F.max("produced_at").alias("_chunk_max"))
        .withColumn(
            "_before",
            F.max("_chunk_max").over(
                Window.partitionBy("topic_partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("topic_partition", "_chunk", "_before")
    )
    within = Window.partitionBy("topic_partition", "_chunk").orderBy("msg_seq").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.max("produced_at").over(within), F.col("_before"))
    return (
        m.join(before_chunk, ["topic_partition", "_chunk"])
        .withColumn("_prior", prior)
        .filter(F.col("produced_at") < F.col("_prior"))
        .select(
            "msg_seq",
            "topic_partition",
            "produced_at",
            (F.unix_micros("_prior") - F.unix_micros("produced_at")).alias("lag_us"),
        )
    )


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, offsets present and offsets missing."""
    m = tables.read_table(spark, folder, "job_messages").select("topic_partition", "msg_offset")
    return (
        m.groupBy("topic_partition")
        .agg(
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
            F.countDistinct("msg_offset").cast("bigint").alias("present"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("present"))
    )


def unknown_fields_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level names beyond the posting schema, and how many messages carry each."""
    m = context.messages(spark, folder, "payload")
    known = F.array(*[F.lit(f) for f in POSTING_FIELDS])
    # json_object_keys accepts single quotes; the strict parse rules those out.
    strict = F.from_json(
        F.col("payload"),
        "x string, _c string",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_c"},
    )
    objects = m.select("msg_seq", F.json_object_keys("payload").alias("names"), strict.alias("_p")).filter(
        F.col("names").isNotNull() & F.col("_p._c").isNull()
    )
    names = objects.select("msg_seq", F.explode(F.array_distinct("names")).alias("field"))
    return (
        names.filter(~F.array_contains(known, F.col("field")))
        .groupBy("field")
        .agg(F.countDistinct("msg_seq").cast("bigint").alias("messages"))
    )


def title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised titles reached from two or more distinct raw titles.

    Counting happens per raw title first, so the Python normalisation runs once per
    distinct title, not once per message."""
    per_title = (
        context.decoded(spark, folder)
        .filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return (
        per_title.withColumn("norm_title", norm_title("title"))
        .groupBy("norm_title")
        .agg(F.count(F.lit(1)).cast("bigint").alias("variants"), F.sum("messages").cast("bigint").alias("messages"))
        .filter(F.col("variants") >= 2)
    )


def hot_keys_top(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The busiest composite keys (a top-k report), ties by key in UTF-8 byte order."""
    k = context.keyed(spark, folder)
    counts = k.groupBy("cache_key").agg(F.count(F.lit(1)).alias("messages"))
    total = k.agg(F.count(F.lit(1)).alias("total"))
    ranked = counts.orderBy(F.desc("messages"), F.col("cache_key").cast("binary")).limit(top)
    w = Window.orderBy(F.desc("messages"), F.col("cache_key").cast("binary"))
    return ranked.crossJoin(total).select(
        F.row_number().over(w).cast("int").alias("rank"),
        "cache_key",
        F.col("messages").cast("bigint"),
        (F.col("messages") / F.col("total")).alias("share"),
    )


def key_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys formed by two or more distinct (company, title) pairs (null is not 'null')."""
    k = context.keyed(spark, folder)
    pairs = k.groupBy("cache_key", "company", "title").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("cache_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("pairs"), F.sum("n").cast("bigint").alias("messages"))
        .filter(F.col("pairs") >= 2)
    )


def new_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Keys first seen per UTC day, and how many of them the cache already answers."""
    k = context.keyed(spark, folder, "produced_at")
    firsts = k.groupBy("cache_key").agg(F.min_by("produced_at", "msg_seq").alias("first_at"))
    live = live_entries(context.cache_table(spark, folder)).select("cache_key", F.lit(True).alias("_live"))
    return (
        firsts.join(live, "cache_key", "left")
        .groupBy(utc_day("first_at").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("new_keys"),
            F.count_if(F.col("_live").isNotNull()).cast("bigint").alias("with_entry"),
        )
    )


def unused_cache_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Live entries that no decoded posting asks for."""
    asked = context.keyed(spark, folder).select("cache_key").distinct()
    return (
        live_entries(context.cache_table(spark, folder))
        .join(asked, "cache_key", "left_anti")
        .select("cache_key", "seniority", "msg_seq")
    )


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive postings encoded as posting JSON, null fields written as null."""
    a = tables.distinct_messages(tables.read_table(spark, folder, "posting_archive"), "archive_id")
    return a.select("archive_id", encode_posting().alias("value"))
