"""Keyed record sinks: enriched postings as ``(key, value)`` records.

``key`` is the composite key and ``value`` the posting JSON (null fields written as
``null``). Records whose key plus value exceed the producer's size limit cannot be written to a
topic; :func:`oversized_records` gives them for the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachewise.functions.records import MAX_RECORD_BYTES, encode_posting, record_bytes


def _records(output: DataFrame, id_cols) -> DataFrame:
    return output.select(*id_cols, F.col("cache_key").alias("key"), encode_posting().alias("value"))


def keyed_records(output: DataFrame, *, id_cols=("msg_seq",), max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """``(id_cols, key, value)`` of the output rows that fit in one record."""
    return _records(output, id_cols).filter(record_bytes(F.col("key"), F.col("value")) <= F.lit(max_bytes))


def oversized_records(output: DataFrame, *, id_cols=("msg_seq",), max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """``(id_cols, key, value, reason)`` of the rows that :func:`keyed_records` leaves out."""
    records = _records(output, id_cols).filter(record_bytes(F.col("key"), F.col("value")) > F.lit(max_bytes))
    return records.withColumn("reason", F.lit("oversized"))


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``(key, value)`` records to a topic with Spark's Kafka sink (at-least-once;
    the connector must be on the classpath)."""
    (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_folder(records: DataFrame, path: str) -> None:
    """Write the records as Parquet to a folder, replacing a previous write whole."""
    records.write.mode("overwrite").parquet(path)
