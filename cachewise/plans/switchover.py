"""What changes for readers of the output when this job replaces one that asks posting by posting.

The other application handles postings one at a time. It looks the key's entry up, and an entry, even
a 0, replaces the posting's own level. A posting that is then at 0 is asked for itself, and the answer,
0 for a failure, becomes its level and the key's entry. Postings still at 0 don't leave.

Once an entry is not 0 it stays, so a key's history has at most two turning points: the first posting
that is asked for when the key has no entry, and the first one from there on that gets an answer.
Both are minima over the key's postings, which combine on the map side, so no task has to walk
through a key in order and a busy key is split like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import url_request_id
from cachewise.functions.records import MAX_RECORD_BYTES, POSTING_FIELDS, encode_posting, record_bytes
from cachewise.operators.inference import call_service
from cachewise.operators.joins import join_per_key
from cachewise.operators.materialize import materialize, scratch_path
from cachewise.plans import context
from cachewise.plans.enrichment import ServiceOptions, call_log, write_run
from cachewise.plans.postings import posting_run


def posting_answers(rows: DataFrame, table: DataFrame, service: ServiceOptions) -> DataFrame:
    """``(company, title, answer)`` for all that postings of keys without a non-zero entry could ask,
    0 where the service fails. The same question is asked once."""
    open_rows = rows.join(table.filter(F.col("seniority") != 0).select("cache_key"), "cache_key", "left_anti")
    questions = materialize(
        open_rows.filter("askable").groupBy("company", "title").agg(F.min("request_id").alias("request_id"))
        .withColumn("question", F.sha2(F.concat_ws("\n", F.length("company"), "company", "title"), 256))
    )
    calls = materialize(call_service(
        questions, service.client_factory, request_key="question", batch_size=service.batch_size,
        max_calls_per_second=service.max_calls_per_second, concurrency=service.concurrency,
    ))
    answers = calls.select(F.col("request_key").alias("question"), F.coalesce("seniority", F.lit(0)).alias("answer"))
    return questions.join(answers, "question").select("company", "title", "answer")


def one_by_one_levels(rows: DataFrame, table: DataFrame, answers: DataFrame) -> DataFrame:
    """``rows`` with ``level``, what the application gives them (null: the posting doesn't leave), and
    ``had_entry``, whether their key had an entry when they came.

    ``rows`` have ``msg_seq``, ``cache_key``, the posting's own ``seniority``, ``company``, ``title`` and
    ``askable``; ``table`` is the cache at the start ``(cache_key, seniority)``."""
    rows = materialize(join_per_key(rows, answers, ["company", "title"]))
    entries = materialize(table.select("cache_key", F.col("seniority").alias("entry")))
    seen = join_per_key(rows, entries, "cache_key")
    asked = F.col("askable") & ((F.col("seniority") == 0) | F.col("entry").isNotNull())
    opened = (
        seen.filter(F.coalesce(F.col("entry"), F.lit(0)) == 0).groupBy("cache_key")
        .agg(F.min(F.when(asked, F.col("msg_seq"))).alias("first_asked"))
    )
    answered = (
        join_per_key(rows.filter("askable and answer != 0"), opened, "cache_key", "inner").filter(F.col("msg_seq") >= F.col("first_asked"))
        .groupBy("cache_key").agg(F.min(F.struct("msg_seq", "answer")).alias("settled"))
    )
    turns = entries.join(opened, "cache_key", "full").join(answered, "cache_key", "left")
    at = F.col("msg_seq")
    level = (
        F.when(F.col("entry") != 0, F.col("entry"))
        .when(at >= F.col("settled.msg_seq"), F.col("settled.answer"))
        .when(F.col("entry").isNull() & F.coalesce(at < F.col("first_asked"), F.lit(True)), F.col("seniority"))
    )
    had_entry = F.col("entry").isNotNull() | F.coalesce(at > F.col("first_asked"), F.lit(False))
    return join_per_key(rows, turns, "cache_key").select(
        *[F.col(c) for c in rows.columns], F.when(level != 0, level).cast("int").alias("level"), had_entry.alias("had_entry")
    )


@dataclass
class Switchover:
    """``application`` is the other application's output, ``changes`` the postings that differ."""

    application: DataFrame
    changes: DataFrame


def compare_applications(spark: SparkSession, folder: str, root: str) -> Switchover:
    """Run this job over the topic as batch 0 under ``root``, write the other application's output to
    ``application`` beside it, and compare the two.

    As with the application, a posting whose key had an entry loses ``scraped_on`` and ``uuid``.
    Postings above the size limit take no part."""
    service = context.recorded_service(folder)
    landed = write_run(posting_run(spark, folder, store=call_log(root, 0)), root, 0)
    fits = record_bytes(F.col("cache_key"), encode_posting()) <= MAX_RECORD_BYTES
    own = landed.filter(F.col("decoded") & fits).withColumn("new_seniority", F.when(F.col("outcome") == "output", F.col("seniority")))
    rows = own.withColumn("seniority", F.col("own_seniority")).withColumn("request_id", url_request_id()) \
        .withColumn("askable", F.col("company").isNotNull() & F.col("title").isNotNull() & F.col("request_id").isNotNull())
    rows = materialize(rows.select("msg_seq", "cache_key", *POSTING_FIELDS, "new_seniority", "request_id", "askable"))
    table = materialize(context.cache_table(spark, folder).select("cache_key", "seniority"))
    levels = materialize(one_by_one_levels(rows, table, posting_answers(rows, table, service)))
    kept = {c: F.when(~F.col("had_entry"), F.col(c)).alias(c) for c in ("scraped_on", "uuid")} | {"seniority": F.col("level").alias("seniority")}
    levels.filter("level is not null").select("msg_seq", "cache_key", *[kept.get(c, F.col(c)) for c in POSTING_FIELDS]) \
        .write.mode("overwrite").parquet(f"{root}/application")
    changes = levels.filter(~F.col("level").eqNullSafe(F.col("new_seniority"))).select(
        "msg_seq", "cache_key", F.col("level").alias("old_seniority"), "new_seniority"
    )
    return Switchover(spark.read.parquet(f"{root}/application"), changes)


def switchover_diff(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The postings that would leave with another level, or from only one of the two applications."""
    return compare_applications(spark, folder, out_root or scratch_path(spark, "switchover")).changes
