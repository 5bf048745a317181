"""Queries over the answer topic (the cache log).

Every function takes ``(spark, folder)``; see :mod:`cachewise.plans.context`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.operators import cache as ops
from cachewise.operators.materialize import scratch_path
from cachewise.plans import context
from cachewise.sources import tables

AUDIT_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)


def cache_log_source(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """The typed cache log; rows left out (null key, undecodable payload) are written to a
    rejects table."""
    msgs = tables.cache_messages(spark, folder)
    target = rejects_dir or scratch_path(spark, "cache-log-rejects")
    tables.cache_log_rejects(msgs).write.mode("overwrite").parquet(target)
    return tables.cache_log(msgs)


def cache_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Answer-topic records the cache log leaves out, with the reason: ``null_key``,
    ``malformed`` or ``null_record`` (the literal ``null``, which is not a tombstone)."""
    return tables.cache_log_rejects(tables.cache_messages(spark, folder)).select(
        "msg_seq", "cache_key", "reason", "payload", "produced_at"
    )


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Last write per key wins; a tombstone as the last write removes the key."""
    return context.cache_table(spark, folder).select("cache_key", "seniority", "msg_seq")


def cache_as_of(spark: SparkSession, folder: str, cutoff: dt.datetime = AUDIT_CUTOFF) -> DataFrame:
    """The cache table as it stood at ``cutoff``."""
    return ops.cache_as_of(context.cache_log(spark, folder), cutoff).select("cache_key", "seniority", "msg_seq")


def cache_compaction(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    """Compact the log to its live entries and write that as the new log.

    The compacted log is written to a new folder and only then takes the old one's place
    (by the caller switching to the returned path), so a failure leaves the old log whole."""
    target = log_dir or scratch_path(spark, "cache-log-compacted")
    ops.compact(context.cache_log(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def cache_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose history holds different non-zero levels."""
    return ops.conflicts(context.cache_log(spark, folder))


def cache_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: versions, deletions, cached failures and the current state."""
    return ops.key_history(context.cache_log(spark, folder))


def cache_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Versions and new keys per UTC day, with the running key count."""
    return ops.growth(context.cache_log(spark, folder))


def cache_table_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Live entries only (level non-zero)."""
    return ops.live_entries(context.cache_table(spark, folder)).select(
        "cache_key", "seniority", "msg_seq", F.col("produced_at")
    )
