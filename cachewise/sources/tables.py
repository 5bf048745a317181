"""Reading the landed topics and tables.

Every table lives as ``<folder>/<name>.parquet``. Readers select only the columns a job
needs so that Parquet scans prune; deduplication of replayed deliveries happens here,
once, before anything else reads the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import composite_key, url_request_id
from cachewise.functions.records import POSTING_FIELDS, STATUS_OK, with_decoded_payload

MESSAGE_COLUMNS = ("msg_seq", "topic_partition", "msg_offset", "msg_key", "payload", "produced_at")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_messages(messages: DataFrame, seq: str = "msg_seq") -> DataFrame:
    """One row per ``seq`` value. Rows sharing a sequence number are identical replays,
    so any copy may be kept. Hash-partitions on ``seq``, which no hot key can skew."""
    return messages.dropDuplicates([seq])


def posting_messages(spark: SparkSession, folder: str, columns=MESSAGE_COLUMNS) -> DataFrame:
    """The posting topic, replays removed."""
    return distinct_messages(read_table(spark, folder, "job_messages").select(*columns))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``status`` and the decoded posting fields added."""
    return with_decoded_payload(messages, "payload")


def keyed_postings(decoded: DataFrame) -> DataFrame:
    """Only the decoded (status ok) rows, with ``cache_key`` and ``request_id`` added."""
    return (
        decoded.filter(F.col("status") == STATUS_OK)
        .withColumn("cache_key", composite_key("company", "title"))
        .withColumn("request_id", url_request_id("url"))
    )


def cache_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The answer topic, replays removed."""
    return distinct_messages(
        read_table(spark, folder, "cache_messages").select(
            "msg_seq", "topic_partition", "msg_offset", "cache_key", "payload", "produced_at"
        )
    )


def decoded_cache_records(messages: DataFrame) -> DataFrame:
    """Answer-topic rows with ``status`` and the decoded level; a null payload is a tombstone."""
    return with_decoded_payload(messages, "payload").select(
        *messages.columns, "status", F.col("seniority")
    )


def cache_log(messages: DataFrame) -> DataFrame:
    """The typed cache log: ``(msg_seq, cache_key, seniority, produced_at)``.

    A row is kept when its key is not null and its payload is a tombstone (null bytes,
    ``seniority`` null) or decodes ok. The key is taken as given, never rebuilt from the
    payload, whose other fields are ignored. Undecodable rows and the literal ``null`` are
    left out; :func:`cache_log_rejects` lists them.
    """
    d = decoded_cache_records(messages)
    return d.filter(
        F.col("cache_key").isNotNull() & (F.col("payload").isNull() | (F.col("status") == STATUS_OK))
    ).select(
        "msg_seq",
        "cache_key",
        F.when(F.col("payload").isNotNull(), F.col("seniority")).cast("int").alias("seniority"),
        "produced_at",
    )


def cache_log_rejects(messages: DataFrame) -> DataFrame:
    """Answer-topic rows left out of the cache log, with the reason."""
    d = decoded_cache_records(messages)
    reason = (
        F.when(F.col("cache_key").isNull(), F.lit("null_key"))
        .when(F.col("payload").isNotNull() & (F.col("status") != STATUS_OK), F.col("status"))
    )
    return d.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "msg_seq", "cache_key", "payload", "produced_at", "reason"
    )


def archive_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The typed posting archive, one row per ``archive_id``; a lost level reads as 0."""
    a = read_table(spark, folder, "posting_archive")
    return distinct_messages(a, "archive_id").select(
        "archive_id",
        *[F.coalesce(F.col(f), F.lit(0)).alias(f) if f == "seniority" else F.col(f) for f in POSTING_FIELDS],
        "archived_at",
    )


def title_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The answers a service gives per exact title (used by the recorded-answer client)."""
    return read_table(spark, folder, "title_levels").select("title", "seniority", "responds")
