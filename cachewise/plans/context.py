"""Shared inputs of the query functions: every function of this package named after a
query takes ``(spark, folder)``, where ``folder`` holds the landed tables
(``job_messages``, ``cache_messages``, ``posting_files``, ``posting_archive``,
``title_levels``) as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import composite_key, url_request_id
from cachewise.functions.records import STATUS_OK, with_decoded_payload
from cachewise.operators.cache import latest_per_key
from cachewise.operators.inference import RecordedAnswersFactory
from cachewise.plans.enrichment import ServiceOptions
from cachewise.sources import tables


def messages(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct posting messages with the given columns (``msg_seq`` always included)."""
    cols = ["msg_seq", *[c for c in columns if c != "msg_seq"]] if columns else list(tables.MESSAGE_COLUMNS)
    return tables.posting_messages(spark, folder, cols)


def decoded(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Distinct messages with ``status`` and decoded fields."""
    return with_decoded_payload(messages(spark, folder, "payload", *extra), "payload")


def keyed(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Decoded (ok) messages with ``cache_key`` and ``request_id``."""
    return (
        decoded(spark, folder, *extra)
        .filter(F.col("status") == STATUS_OK)
        .withColumn("cache_key", composite_key())
        .withColumn("request_id", url_request_id())
    )


def cache_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed cache log of the answer topic."""
    return tables.cache_log(tables.cache_messages(spark, folder))


def cache_table(spark: SparkSession, folder: str) -> DataFrame:
    """``latest_per_key`` over the whole answer topic."""
    return latest_per_key(cache_log(spark, folder))


def recorded_service(folder: str, **caps) -> ServiceOptions:
    """The service as recorded in ``title_levels``: answers per exact title."""
    return ServiceOptions(RecordedAnswersFactory(f"{folder.rstrip('/')}/title_levels.parquet"), **caps)
