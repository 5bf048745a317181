"""Queries over one enrichment run of the posting topic.

Every function takes ``(spark, folder)`` (see :mod:`cachewise.plans.context`). The run
decodes each distinct message, looks its key up in the answer topic's table, asks the
service once per missing key (answers stored in the session's checkpoint folder), and
resolves every decoded row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import utc_day
from cachewise.operators import enrich as ops
from cachewise.operators.cache import merge_answers
from cachewise.operators.inference import call_service
from cachewise.operators.materialize import materialize, scratch_path
from cachewise.plans import context
from cachewise.plans.enrichment import (
    OUTPUT_FIELDS,
    STATS_COLUMNS,
    RunResult,
    ServiceOptions,
    call_log,
    enrich_messages,
    service_caller,
    read_output,
    write_run,
)


def posting_run(
    spark: SparkSession,
    folder: str,
    *,
    service: ServiceOptions | None = None,
    table: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> RunResult:
    """One batch run over the whole posting topic against the answer topic's table."""
    msgs = context.messages(spark, folder, "payload", "produced_at")
    return enrich_messages(
        msgs,
        context.cache_table(spark, folder) if table is None else table,
        service_caller(service or context.recorded_service(folder), store),
        carry=("produced_at",),
    )


def run_records(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """The records of the run landed under ``run_root``, read without calling the service; of a new
    run if no folder is given. Every report below takes ``run_root``."""
    return spark.read.parquet(f"{run_root.rstrip('/')}/records") if run_root else posting_run(spark, folder).records


def enrich_postings(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The batch backfill: writes output, rejects, cache answers and statistics as batch 0
    under ``out_root`` (a fresh folder under the checkpoint folder by default) and returns
    the output table."""
    root = out_root or scratch_path(spark, "enrich-postings")
    write_run(posting_run(spark, folder, store=call_log(root, 0)), root, 0)
    return read_output(spark, root, ["msg_seq"])


def call_stats(spark: SparkSession, folder: str, stats_dir: str | None = None) -> DataFrame:
    """Postings, hits, requests, failures and coalesced rows of one run, appended to a
    stats table as batch 0."""
    target = stats_dir or scratch_path(spark, "call-stats")
    posting_run(spark, folder).stats(0).drop("batch_id").write.mode("overwrite").parquet(f"{target}/batch_id=0")
    stats = spark.read.parquet(target)
    return stats.select(F.col("batch_id").cast("bigint").alias("batch_id"), *STATS_COLUMNS[1:])


def enrich_outcome_counts(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Messages per outcome: ``('output', resolution)`` or ``('reject', reason)``."""
    return (
        run_records(spark, folder, run_root)
        .groupBy("outcome", "detail")
        .agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
    )


def cache_hit_report(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Per UTC day of production: decoded postings, cache hits, service and coalesced."""
    dec = run_records(spark, folder, run_root).filter(F.col("decoded"))
    return (
        dec.groupBy(utc_day("produced_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("decoded"),
            F.count_if(F.col("resolution") == "cache").alias("hits"),
            F.count_if(F.col("resolution") == "service").alias("service"),
            F.count_if(F.col("resolution") == "coalesced").alias("coalesced"),
        )
        .select(
            "day",
            F.col("decoded").cast("bigint"),
            F.col("hits").cast("bigint"),
            F.col("service").cast("bigint"),
            F.col("coalesced").cast("bigint"),
            (F.col("hits") / F.col("decoded")).alias("hit_rate"),
        )
    )


def level_distribution(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Output rows and distinct keys per level."""
    out = run_records(spark, folder, run_root).filter(F.col("outcome") == "output")
    return out.groupBy("seniority").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("cache_key").cast("bigint").alias("keys"),
    )


def company_coverage(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Per exact company text: decoded postings and how many left enriched."""
    dec = run_records(spark, folder, run_root).filter(F.col("decoded"))
    return (
        dec.groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("outcome") == "output").alias("enriched"),
        )
        .select(
            "company",
            F.col("messages").cast("bigint"),
            F.col("enriched").cast("bigint"),
            (F.col("enriched") / F.col("messages")).alias("enriched_share"),
        )
    )


def level_consistency(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Keys whose output rows leave with two or more levels."""
    out = run_records(spark, folder, run_root).filter(F.col("outcome") == "output")
    return (
        out.groupBy("cache_key")
        .agg(F.array_sort(F.collect_set("seniority")).alias("levels"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        .filter(F.size("levels") >= 2)
    )


def audit_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17, run_root: str | None = None
) -> DataFrame:
    """A uniform Bernoulli sample of the output; each row kept independently.

    The draw is a hash of the row id and the seed, so the same seed gives the same
    sample however the rows are partitioned."""
    out = run_records(spark, folder, run_root).filter(F.col("outcome") == "output")
    u = (F.xxhash64(F.col("msg_seq"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return out.filter(u < F.lit(fraction)).select("msg_seq", "cache_key", "seniority", "resolution")


def file_sink(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the run's output as JSON-lines files and read them back.

    Files are written to a staging folder first and the whole folder is published by
    Spark's commit protocol, so readers never see a partial file."""
    from cachewise.sources.files import write_json_lines

    target = out_dir or scratch_path(spark, "file-sink")
    write_json_lines(posting_run(spark, folder).output.select("msg_seq", *OUTPUT_FIELDS), target)
    schema = "msg_seq bigint, cache_key string, company string, location string, seniority int, " \
             "scraped_on bigint, title string, url string, uuid string, resolution string"
    return spark.read.schema(schema).json(target)


def enriched_sink(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keyed records of the output: key the composite key, value the posting JSON.
    Written as Parquet ``(msg_seq, key, value)`` to ``records`` in the folder; records too large
    for a topic go to ``rejects`` beside it."""
    from cachewise.streaming.sinks import keyed_records, oversized_records, write_folder

    target = out_dir or scratch_path(spark, "enriched-sink")
    output = posting_run(spark, folder).output
    write_folder(keyed_records(output), f"{target}/records")
    write_folder(oversized_records(output), f"{target}/rejects")
    return spark.read.parquet(f"{target}/records")


def cache_write_back(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The run's non-zero answers appended to the cache log as batch 0."""
    root = out_root or scratch_path(spark, "cache-write-back")
    run = posting_run(spark, folder)
    run.cache_updates.select("cache_key", "seniority", "msg_seq", F.current_timestamp().alias("produced_at")) \
        .write.mode("overwrite").parquet(f"{root}/cache_log/batch_id=0/source=service")
    return spark.read.parquet(f"{root}/cache_log").select("cache_key", "seniority", "msg_seq")


def cache_merge_answers(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """The cache table after the run's answers are applied after the whole log, written
    as the merged table."""
    run = posting_run(spark, folder)
    target = table_dir or scratch_path(spark, "merged-cache")
    merge_answers(context.cache_table(spark, folder), run.cache_updates).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The requests a run would send, without calling the service. The decoded rows are
    stored once, since both the key summary and the covered-row count read them."""
    rows = materialize(
        context.keyed(spark, folder)
        .select("msg_seq", "cache_key", "request_id", "company", "title", "seniority")
        .withColumn("seq", F.col("msg_seq"))
    )
    summary = ops.summarize_keys(rows, "seq")
    plan = ops.plan_requests(summary, context.cache_table(spark, folder))
    return ops.rows_covered(rows, plan, "seq")


def _planned_calls(spark: SparkSession, folder: str, **caps) -> DataFrame:
    plan = request_plan(spark, folder)
    svc = context.recorded_service(folder, **caps)
    calls = call_service(
        plan.select("cache_key", "request_id", "company", "title"),
        svc.client_factory,
        request_key="cache_key",
        batch_size=svc.batch_size,
        max_calls_per_second=svc.max_calls_per_second,
        concurrency=svc.concurrency,
    )
    return call_log(scratch_path(spark, "planned-calls"), 0)(calls).withColumnRenamed("request_key", "cache_key")


def remote_inference(spark: SparkSession, folder: str) -> DataFrame:
    """One call per planned request, with the first response's level."""
    return _planned_calls(spark, folder).select("cache_key", "request_id", "seniority", "answered")


def inference_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Planned requests that did not give a non-zero level, and why."""
    calls = _planned_calls(spark, folder)
    return calls.filter(F.col("seniority").isNull() | (F.col("seniority") == 0)).select(
        "cache_key",
        "request_id",
        F.when(~F.col("answered"), F.lit("no_response")).otherwise(F.lit("unknown")).alias("failure"),
    )


def batched_inference(spark: SparkSession, folder: str, batch_size: int = 100) -> DataFrame:
    """Planned requests sent in calls of up to ``batch_size``, matched back by id."""
    calls = _planned_calls(spark, folder, batch_size=batch_size)
    return calls.select("cache_key", "request_id", "call_id", "seniority")


def rate_limited_inference(
    spark: SparkSession, folder: str, max_calls_per_second: int = 50, concurrency: int = 8, batch_size: int = 100
) -> DataFrame:
    """Planned requests under a job-wide cap on call rate and calls in flight."""
    calls = _planned_calls(
        spark, folder, batch_size=batch_size, max_calls_per_second=max_calls_per_second, concurrency=concurrency
    )
    return calls.select("cache_key", "request_id", "seniority", "answered")


def request_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids (the empty id included) that two or more planned keys carry."""
    return (
        request_plan(spark, folder)
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("keys"))
        .filter(F.col("keys") >= 2)
    )


def request_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Calls without a cache, with a cache but one call per posting, and with coalescing."""
    rows = context.keyed(spark, folder)
    no_cache = rows.agg(F.count_if(ops.can_request()).cast("bigint").alias("no_cache"))
    per_posting = build_requests(spark, folder).agg(F.count(F.lit(1)).cast("bigint").alias("per_posting"))
    coalesced = request_plan(spark, folder).agg(F.count(F.lit(1)).cast("bigint").alias("coalesced"))
    return (
        no_cache.crossJoin(per_posting)
        .crossJoin(coalesced)
        .withColumn(
            "saved_share",
            F.when(F.col("no_cache") > 0, F.lit(1.0) - F.col("coalesced") / F.col("no_cache")),
        )
    )


# -- the per-posting dataflow, one step at a time (lookup, apply, route, request, merge) --


def cache_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded posting with its key's latest cached level (0 included) or null."""
    rows = context.keyed(spark, folder)
    return ops.lookup(rows, context.cache_table(spark, folder)).select(
        "msg_seq", "cache_key", "cached_seniority"
    )


def _applied(spark: SparkSession, folder: str) -> DataFrame:
    rows = context.keyed(spark, folder)
    return ops.apply_cached_value(ops.lookup(rows, context.cache_table(spark, folder)))


def apply_cached_value(spark: SparkSession, folder: str) -> DataFrame:
    """A cache hit (non-zero cached level) replaces the posting's own level."""
    return _applied(spark, folder).select("msg_seq", "cache_key", "own_seniority", "seniority", "hit")


def level_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Hits whose own non-zero level differs from the cached one."""
    return (
        _applied(spark, folder)
        .filter(F.col("hit") & (F.col("own_seniority") != 0) & (F.col("own_seniority") != F.col("cached_seniority")))
        .select("msg_seq", "cache_key", "own_seniority", "cached_seniority")
    )


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.route_branches(_applied(spark, folder))


def route_branches(spark: SparkSession, folder: str) -> DataFrame:
    """``call-api`` for level 0 after the lookup, ``default`` otherwise."""
    return _routed(spark, folder).select("msg_seq", "branch")


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One request per ``call-api`` posting that can form one (request id, company, title)."""
    r = _routed(spark, folder)
    return r.filter(
        (F.col("branch") == "call-api")
        & F.col("company").isNotNull()
        & F.col("title").isNotNull()
        & F.col("request_id").isNotNull()
    ).select("msg_seq", F.col("request_id").alias("uuid"), "company", "title")


def merge_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``call-api`` posting gets its own answer (no coalescing), then both branches
    are unioned as a bag."""
    routed = materialize(_routed(spark, folder).select("msg_seq", "branch", "seniority"))
    reqs = build_requests(spark, folder).select(
        "msg_seq", F.col("uuid").alias("request_id"), "company", "title"
    )
    answers = materialize(
        call_service(reqs, context.recorded_service(folder).client_factory, request_key="msg_seq")
    ).select(F.col("request_key").cast("bigint").alias("msg_seq"), F.col("seniority").alias("answer"))
    default = routed.filter(F.col("branch") == "default").select("msg_seq", "branch", "seniority")
    api = (
        routed.filter(F.col("branch") == "call-api")
        .join(answers, "msg_seq", "left")
        .select("msg_seq", "branch", F.coalesce(F.col("answer"), F.lit(0)).cast("int").alias("seniority"))
    )
    return default.unionByName(api)


def filter_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the merged branches with a non-zero level."""
    return merge_branches(spark, folder).filter(F.col("seniority") != 0)
