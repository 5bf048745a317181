"""Approximate, bounded-memory summaries of the posting topic.

Every function takes ``(spark, folder)``; see :mod:`cachewise.plans.context`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import utc_day
from cachewise.plans import context

# Keys that the heavy-hitter sketch follows at once.
HEAVY_HITTER_COUNTERS = 10_000


def approx_distinct_keys(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct keys and the exact message count."""
    k = context.keyed(spark, folder, "produced_at")
    return k.groupBy(utc_day("produced_at").alias("day")).agg(
        F.approx_count_distinct("cache_key", rsd).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).cast("bigint").alias("messages"),
    )


def approx_payload_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic partition, approximate p50/p90/p99 of payload bytes (rank error at most
    ``1/accuracy`` of the rows) and the exact maximum."""
    m = context.messages(spark, folder, "topic_partition", "payload").filter(F.col("payload").isNotNull())
    size = F.octet_length("payload").cast("bigint")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (
        m.groupBy("topic_partition")
        .agg(q.alias("q"), F.max(size).alias("max_bytes"))
        .select(
            "topic_partition",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
            F.col("max_bytes").cast("bigint"),
        )
    )


def approx_hot_keys(
    spark: SparkSession, folder: str, min_share: float = 0.01, tracked: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Heavy-hitter keys in one pass with bounded memory, by Spark's ``approx_top_k``.

    Its sketch follows at most ``tracked`` keys a task. Keys whose estimated share reaches
    ``0.75 * min_share`` are reported, so that none at ``min_share`` is missed; there can be no
    more than ``4 / (3 * min_share)`` of them."""
    most = int(4 / (3 * min_share)) + 1
    top = context.keyed(spark, folder).agg(
        F.expr(f"approx_top_k(cache_key, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    share = F.col("key.count") / F.col("n")
    return (
        top.select(F.explode("top").alias("key"), "n").filter(share >= F.lit(0.75 * min_share))
        .select(F.col("key.item").alias("cache_key"), share.alias("est_share"))
    )
