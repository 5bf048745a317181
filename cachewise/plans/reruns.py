"""Runs that follow another run: failed postings again, the whole topic again, a new model.

Each function takes ``(spark, folder)`` (see :mod:`cachewise.plans.context`) and lands all its runs
under ``out_root``, the first as batch 0, with every service call in ``calls``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import url_request_id
from cachewise.functions.records import MAX_RECORD_BYTES, POSTING_FIELDS
from cachewise.operators.cache import extended_log, latest_per_key
from cachewise.operators.joins import join_per_key
from cachewise.operators.materialize import delete_folder, materialize, scratch_path
from cachewise.plans import context
from cachewise.plans.enrichment import call_log, enrich_typed, service_caller, write_run
from cachewise.plans.postings import posting_run


def _first_run(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The landed records of a run over the topic, and the cache table with its answers."""
    landed = write_run(posting_run(spark, folder, store=call_log(root, 0)), root, 0)
    answers = spark.read.parquet(f"{root}/cache_log/batch_id=0").withColumn("batch_id", F.lit(0))
    return landed, latest_per_key(extended_log(context.cache_log(spark, folder), answers), order="order")


def _replace(landed: DataFrame, path: str, kept: DataFrame) -> None:
    """Write ``kept``, rows of the landed records, in place of the part of them at ``path``."""
    stored = materialize(kept.select(*[c for c in landed.columns if c != "outcome"]))
    stored.write.mode("overwrite").parquet(path)


def reject_retry(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Run the postings that failed once more, against the cache as the first run left it. What
    succeeds joins the output and the cache log as batch 1; what fails again is in its rejects, and the
    rejects of the first run lose the postings that were tried again."""
    root = out_root or scratch_path(spark, "reject-retry")
    landed, table = _first_run(spark, folder, root)
    failed = landed.filter(F.col("detail") == "failed").select("msg_seq", *POSTING_FIELDS)
    ask = service_caller(context.recorded_service(folder), call_log(root, 1))
    retried = enrich_typed(failed, table, ask, id_cols=("msg_seq",), seq=F.col("msg_seq"), max_record_bytes=MAX_RECORD_BYTES)
    again = write_run(retried, root, 1)
    others = landed.filter((F.col("outcome") == "reject") & (F.col("detail") != "failed"))
    _replace(landed, f"{root}/records/batch_id=0/outcome=reject", others)
    return again.select("msg_seq", "cache_key", "resolution", "seniority")


def reprocess_topic(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Read the topic again from its start on the cache that the first run left, and list the
    postings that leave with another level. The second run's output replaces that of the first."""
    root = out_root or scratch_path(spark, "reprocess")
    landed, table = _first_run(spark, folder, root)
    again = write_run(posting_run(spark, folder, table=table, store=call_log(root, 1)), root, 1)
    first = landed.filter(F.col("decoded") & (F.col("detail") != "oversized")).select(
        "msg_seq", F.col("resolution").alias("first_resolution"), F.col("seniority").alias("first_seniority")
    )
    second = again.filter(F.col("outcome") == "output").select("msg_seq", "cache_key", F.col("seniority").alias("second_seniority"))
    changed = materialize(
        second.join(first, "msg_seq").filter(~F.col("first_seniority").eqNullSafe(F.col("second_seniority")))
        .select("msg_seq", "cache_key", "first_resolution", "first_seniority", "second_seniority")
    )
    delete_folder(spark, f"{root}/records/batch_id=0")
    return changed


def model_upgrade(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Ask a new model for every cached key that delivered postings used, and list the postings whose
    level changes. The replaced entries and the corrected postings are written as batch 1, and the
    postings as they were leave the first run's output; keys without an answer go to ``retries``."""
    root = out_root or scratch_path(spark, "model-upgrade")
    landed, _ = _first_run(spark, folder, root)
    hits = landed.filter((F.col("outcome") == "output") & (F.col("resolution") == "cache"))
    used = materialize(hits.groupBy("cache_key").agg(F.max("seniority").alias("old_seniority")))
    request = F.struct("msg_seq", "request_id", "company", "title")
    askable = landed.filter("decoded").withColumn("request_id", url_request_id()).dropna(subset=["company", "title", "request_id"])
    requests = askable.groupBy("cache_key").agg(F.min(request).alias("r")).join(used, "cache_key").select("cache_key", "old_seniority", "r.*")
    requests = materialize(requests)
    answers = service_caller(context.recorded_service(folder), call_log(root, 1))(requests).select(
        "cache_key", F.col("seniority").alias("new_seniority")
    )
    answered = materialize(requests.join(answers, "cache_key", "left"))
    known = F.coalesce(F.col("new_seniority") != 0, F.lit(False))
    answered.filter(~known).select("cache_key", "request_id").write.mode("overwrite").parquet(f"{root}/retries/batch_id=1")
    replaced = answered.filter(known & (F.col("new_seniority") != F.col("old_seniority")))
    replaced.select(
        "cache_key", F.col("new_seniority").alias("seniority"), "msg_seq", F.current_timestamp().alias("produced_at")
    ).write.mode("overwrite").parquet(f"{root}/cache_log/batch_id=1/source=service")
    corrected = join_per_key(hits, replaced.select("cache_key", "old_seniority", "new_seniority"), "cache_key", "inner")
    corrected.withColumn("seniority", F.col("new_seniority")).drop("new_seniority").write.mode("overwrite").partitionBy(
        "outcome"
    ).parquet(f"{root}/records/batch_id=1")
    delivered = landed.filter(F.col("outcome") == "output")
    known = join_per_key(delivered, replaced.select("cache_key", F.lit(True).alias("replaced")), "cache_key")
    stale = F.coalesce(F.col("replaced"), F.lit(False)) & (F.col("resolution") == "cache")
    _replace(landed, f"{root}/records/batch_id=0/outcome=output", known.filter(~stale))
    return spark.read.parquet(f"{root}/records/batch_id=1").select(
        "msg_seq", "cache_key", "old_seniority", F.col("seniority").alias("new_seniority")
    )
