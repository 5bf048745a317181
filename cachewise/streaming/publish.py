"""Sending the stream's results on to topics, each record once.

Every micro-batch sends two topics: ``enriched`` gets each posting that leaves with a level, and
``answers`` each posting whose own request was answered, so that it can be read as a cache log. Both
hold ``(key, value)`` records, the composite key and the posting as JSON.

A ledger, ``sent/topic=<topic>/batch_id=<n>``, notes what was sent. A micro-batch that runs again after
a crash skips the topics that its ledger entries name.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cachewise.streaming.cache_log import is_complete
from cachewise.streaming.sinks import keyed_records, write_folder, write_kafka

TOPICS = ("enriched", "answers")


class Topics(Protocol):
    def send(self, topic: str, batch_id: int, records: DataFrame) -> None: ...


@dataclass
class FolderTopics:
    """Topics as folders of Parquet files, ``<root>/<topic>/batch_id=<n>``. A batch that is sent again
    replaces itself, so records are there exactly once."""

    root: str

    def send(self, topic: str, batch_id: int, records: DataFrame) -> None:
        write_folder(records, f"{self.root.rstrip('/')}/{topic}/batch_id={batch_id}")

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """``(msg_seq, key, value, batch_id)`` of everything sent."""
        schema = "msg_seq bigint, key string, value string, batch_id int"
        return spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{topic}")


@dataclass
class KafkaTopics:
    """Topics of a Kafka cluster; ``names`` maps ``enriched`` and ``answers`` to theirs. Spark's sink may
    send records again when a task or the application fails while it sends."""

    bootstrap_servers: str
    names: dict[str, str]

    def send(self, topic: str, batch_id: int, records: DataFrame) -> None:
        write_kafka(records, self.bootstrap_servers, self.names[topic])


def publish_batch(landed: DataFrame, root: str, batch_id: int, topics: Topics) -> None:
    """Send the landed records of a micro-batch, unless the ledger under ``root`` says that they were.
    Records above the size limit are not sent."""
    spark = landed.sparkSession
    output = landed.filter(F.col("outcome") == "output")
    for topic in TOPICS:
        entry = f"{root.rstrip('/')}/sent/topic={topic}/batch_id={batch_id}"
        if is_complete(spark, entry):
            continue
        chosen = output if topic == "enriched" else output.filter(F.col("resolution") == "service")
        seen = Observation()
        topics.send(topic, batch_id, keyed_records(chosen).observe(seen, F.count(F.lit(1)).alias("records")))
        spark.range(1).select(F.lit(seen.get["records"]).cast("long").alias("records"), F.current_timestamp().alias("sent_at")) \
            .write.mode("overwrite").parquet(entry)
