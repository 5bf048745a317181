"""Looking after the cache: seed a new one from the archive, take back answers that were wrong.

Each function takes ``(spark, folder)`` (see :mod:`cachewise.plans.context`) and writes its tables under
``out_root``, by default a fresh folder under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import composite_key
from cachewise.functions.records import MAX_RECORD_BYTES, POSTING_FIELDS, encode_posting
from cachewise.operators.cache import latest_per_key
from cachewise.operators.materialize import materialize, scratch_path
from cachewise.plans import context
from cachewise.plans.enrichment import call_log, enrich_typed, service_caller, write_run
from cachewise.plans.postings import posting_run
from cachewise.sources import tables


def cache_seed(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The levels that archived postings carry, as the first entries of an empty cache: per key the one
    loaded last, and how many messages of the topic it will serve.

    ``answers`` gets them as records of the answer topic, which :func:`cachewise.sources.tables.cache_log`
    reads, and ``disagreements`` the keys whose archived postings carry several levels."""
    root = out_root or scratch_path(spark, "cache-seed")
    archive = tables.archive_postings(spark, folder).dropna(subset=["company", "title"]).filter(F.col("seniority") != 0)
    newest = F.max_by(F.struct(*POSTING_FIELDS, "archive_id", "archived_at"), "archive_id").alias("newest")
    keys = materialize(
        archive.groupBy(composite_key().alias("cache_key")).agg(newest, F.collect_set("seniority").alias("levels"))
    )
    seed = keys.select("cache_key", "newest.*")
    seed.select(
        F.col("archive_id").alias("msg_seq"), F.lit(0).alias("topic_partition"), F.col("archive_id").alias("msg_offset"),
        "cache_key", encode_posting().alias("payload"), F.col("archived_at").alias("produced_at"),
    ).write.mode("overwrite").parquet(f"{root}/answers")
    keys.filter(F.size("levels") > 1).select("cache_key", F.array_sort("levels").alias("levels")) \
        .write.mode("overwrite").parquet(f"{root}/disagreements")
    served = context.keyed(spark, folder).groupBy("cache_key").agg(F.count(F.lit(1)).alias("postings"))
    return seed.join(served, "cache_key", "left").select(
        "cache_key", "seniority", "archive_id", F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings")
    )


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key, which may be null, isn't one of the stored ``keys``."""
    return rows.join(keys, "cache_key", "left_anti")


def cache_rollback(
    spark: SparkSession,
    folder: str,
    out_root: str | None = None,
    *,
    start: str = "2026-02-01T00:00:00Z",
    end: str = "2026-03-01T00:00:00Z",
) -> DataFrame:
    """Take back what was written to the cache from ``start`` until before ``end``, and list the delivered
    postings whose level changes; a level is null where the posting isn't delivered.

    Only postings of keys with a recalled entry are looked at again. A key falls back to its newest
    remaining entry, and the service is asked only where none is left. Under ``out_root``,
    ``records/batch_id=1`` replaces the postings of these keys, ``cache_log`` is the log as corrected
    and ``recalled`` holds what was taken out of it."""
    root = out_root or scratch_path(spark, "cache-rollback")
    log = materialize(context.cache_log(spark, folder))
    run = posting_run(spark, folder, table=latest_per_key(log), store=call_log(root, 0))
    landed = write_run(run, root, 0)

    at = F.col("produced_at")
    faulty = (at >= F.lit(start).cast("timestamp")) & (at < F.lit(end).cast("timestamp"))
    log.filter(faulty).write.mode("overwrite").parquet(f"{root}/recalled")
    remaining = log.filter(~faulty)
    remaining.write.mode("overwrite").parquet(f"{root}/cache_log/batch_id=-1/source=topic")
    keys = materialize(log.filter(faulty).select("cache_key").distinct())

    affected = materialize(landed.filter("decoded").join(keys, "cache_key", "left_semi"))
    postings = affected.withColumn("seniority", F.col("own_seniority")).select("msg_seq", *POSTING_FIELDS, "produced_at")
    corrected = write_run(
        enrich_typed(
            postings, latest_per_key(remaining, keys), service_caller(context.recorded_service(folder), call_log(root, 1)),
            id_cols=("msg_seq",), seq=F.col("msg_seq"), max_record_bytes=MAX_RECORD_BYTES, carry=("produced_at",),
        ),
        root, 1,
    )
    first_answers = f"{root}/cache_log/batch_id=0/source=service"
    for stored, path in [
        (materialize(_without(landed, keys)), f"{root}/records/batch_id=0"),
        (materialize(_without(spark.read.parquet(first_answers), keys)), first_answers),
    ]:
        parts = ["outcome"] if "outcome" in stored.columns else []
        stored.write.mode("overwrite").partitionBy(*parts).parquet(path)

    def level(name: str):
        return F.when(F.col("outcome") == "output", F.col("seniority")).alias(name)

    before = affected.select("msg_seq", "cache_key", level("old_seniority"))
    after = corrected.select("msg_seq", level("new_seniority"))
    return before.join(after, "msg_seq").filter(~F.col("old_seniority").eqNullSafe(F.col("new_seniority"))).select(
        "msg_seq", "cache_key", "old_seniority", "new_seniority"
    )
