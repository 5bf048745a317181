"""Group messages that describe one job: connected components over shared ids.

Messages are linked when they share a non-null posting uuid or a non-empty request id. Each
id links its messages to the first of them, so an id on a third of all messages gives one
edge per message, and :func:`cachewise.operators.components.connected_components` does the
rest, however long a chain of links is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.operators.components import connected_components
from cachewise.operators.materialize import materialize
from cachewise.plans import context


def id_edges(messages: DataFrame) -> DataFrame:
    """``(msg_seq, node)`` edges from each message to its uuid and request id."""
    u = messages.filter(F.col("uuid").isNotNull()).select("msg_seq", F.concat(F.lit("u:"), "uuid").alias("node"))
    r = messages.filter(F.col("request_id").isNotNull() & (F.col("request_id") != "")).select(
        "msg_seq", F.concat(F.lit("r:"), "request_id").alias("node")
    )
    return u.unionByName(r)


def connected_groups(messages: DataFrame) -> DataFrame:
    """``(msg_seq, group_seq)``: the lowest ``msg_seq`` in each message's component."""
    edges = materialize(id_edges(messages))
    first = edges.groupBy("node").agg(F.min("msg_seq").alias("first"))
    groups = connected_components(edges.join(first, "node"), "msg_seq", "first")
    return messages.select("msg_seq").join(groups.withColumnRenamed("id", "msg_seq"), "msg_seq", "left").select(
        "msg_seq", F.coalesce("component", "msg_seq").alias("group_seq")
    )


def posting_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages grouped through shared posting uuids and request ids."""
    return connected_groups(context.keyed(spark, folder).select("msg_seq", "uuid", "request_id"))
