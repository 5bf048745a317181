"""Smaller streaming jobs: the decoded posting feed, landed-file intake and enrichment,
first-seen deduplication, hourly monitors and the live cache table.

Each ``start_*`` function takes a streaming DataFrame (see
:mod:`cachewise.streaming.sources`), a table folder ``root`` and a ``checkpoint`` folder,
and returns the started query; ``trigger`` defaults to ``availableNow``. Tables are
written per micro-batch into ``batch_id=<n>`` folders that a replay overwrites whole; the
``read_*`` functions give the current result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cachewise.functions.keys import composite_key, utc_hour_start
from cachewise.functions.records import POSTING_FIELDS, STATUS_OK, with_decoded_payload
from cachewise.operators.cache import latest_per_key
from cachewise.operators.materialize import materialize, temporary_tables
from cachewise.plans.enrichment import OUTPUT_FIELDS, ServiceOptions, enrich_typed, service_caller, write_run
from cachewise.sources import tables
from cachewise.sources.files import clean_line, is_blank, with_line_numbers, write_json_lines
from cachewise.streaming.cache_log import cache_log_before, compact_cache_log, seed_cache_log
from cachewise.streaming.commits import run_once
from cachewise.streaming.enrich_stream import recorded_calls
from cachewise.streaming.replays import first_deliveries

FILE_ID = ("file_path", "line_no")


def start_query(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``df`` through ``foreachBatch(fn)``.

    ``state_partitions`` fixes the number of state-store partitions of a stateful query
    for its whole life (Spark records it in the checkpoint on the first start): size it
    to the state, not to the largest batch shuffle. The session setting is restored as
    soon as the query has taken its own copy of the session."""
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        return (
            df.writeStream.outputMode(mode)
            .foreachBatch(fn)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
    finally:
        spark.conf.set(key, previous)



# -- the decoded posting feed --------------------------------------------------------------


def start_posting_source(
    messages: DataFrame,
    *,
    root: str,
    checkpoint: str,
    trigger=None,
    state_partitions: int | None = None,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Decode each new message once (:mod:`cachewise.streaming.replays`) into ``postings/batch_id=<n>``, partitioned by
    ``status``: the ``status=ok`` part is the decoded feed and the other parts are the
    rejects table, which keeps the raw payload. One write per micro-batch; with small
    triggers (the feed's default is 100 messages) ``files_per_batch`` keeps it to one
    file per status."""
    root = root.rstrip("/")
    stream = first_deliveries(messages)

    def batch(df: DataFrame, batch_id: int) -> None:
        d = with_decoded_payload(df, "payload").select(
            "msg_seq", "topic_partition", "msg_offset", "produced_at", "status", *POSTING_FIELDS,
            F.when(F.col("status") != STATUS_OK, F.col("payload")).alias("payload"),
        )
        if files_per_batch:
            d = d.coalesce(files_per_batch)
        d.write.mode("overwrite").partitionBy("status").parquet(f"{root}/postings/batch_id={batch_id}")

    return start_query(stream, batch, checkpoint, trigger, state_partitions=state_partitions)


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded message, whatever its status."""
    return spark.read.parquet(f"{root.rstrip('/')}/postings").drop("batch_id", "payload")


def read_posting_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that did not decode, with the payload as delivered."""
    return spark.read.parquet(f"{root.rstrip('/')}/postings").filter(F.col("status") != STATUS_OK).drop("batch_id")


# -- landed files --------------------------------------------------------------------------


def decoded_lines(lines: DataFrame) -> DataFrame:
    """The non-blank lines of :func:`cachewise.sources.files.read_landing_files`, cleaned, decoded and
    numbered; ``line`` keeps the cleaned text for quarantine. They are stored once."""
    rows = lines.withColumn("row", F.monotonically_increasing_id()).withColumn("line", clean_line(F.col("line")))
    return with_line_numbers(materialize(with_decoded_payload(rows, "line"))).filter(~is_blank(F.col("line")))


def start_file_source(files: DataFrame, *, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Decode every line of each newly landed file once: ``lines/batch_id=<n>`` holds all
    non-blank lines with status and fields, ``quarantine/batch_id=<n>`` the ones that are
    not ok with their path, line number and text."""
    root = root.rstrip("/")

    def batch(df: DataFrame, batch_id: int) -> None:
        with temporary_tables(df.sparkSession):
            d = decoded_lines(df)
            d.filter(F.col("status") != STATUS_OK).select("file_path", "line_no", "status", "line").write.mode(
                "overwrite"
            ).parquet(f"{root}/quarantine/batch_id={batch_id}")
            d.select("file_path", "line_no", "status", *POSTING_FIELDS).write.mode("overwrite").parquet(
                f"{root}/lines/batch_id={batch_id}"
            )

    return start_query(files, batch, checkpoint, trigger)


def start_file_enrichment(
    files: DataFrame,
    *,
    root: str,
    checkpoint: str,
    service: ServiceOptions,
    seed_log: DataFrame,
    trigger=None,
    compact_every: int = 50,
) -> StreamingQuery:
    """The file deployment: each new file's lines are decoded and enriched in landing
    order (``file_modified, file_path, line_no``) against the cache as extended by earlier
    batches; answers are appended to the cache log, undecodable lines quarantined in the
    rejects, and the enriched postings landed as JSON-lines files in
    ``landed/batch_id=<n>``. The cache log is compacted before every ``compact_every``-th batch,
    and readers see whole batches (:mod:`cachewise.streaming.commits`). In production use ``trigger={"processingTime": "1 minute"}``."""
    root = root.rstrip("/")
    seed_cache_log(seed_log, root)
    own_log_parts: list[tuple[int, str]] = []

    def enrich_files(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if batch_id and batch_id % compact_every == 0:
            compact_cache_log(spark, root, batch_id - 1, own_log_parts)
        d = decoded_lines(df)
        ok = d.filter(F.col("status") == STATUS_OK)
        bad = d.filter(F.col("status") != STATUS_OK).select(*FILE_ID, "status", F.col("line").alias("payload"))
        keys = materialize(ok.select(composite_key().alias("cache_key")).distinct())
        table = latest_per_key(cache_log_before(spark, root, batch_id), keys, order="order")
        run = enrich_typed(
            ok,
            table,
            service_caller(service, recorded_calls(root, batch_id)),
            id_cols=FILE_ID,
            seq=F.struct("file_modified", "file_path", "line_no"),
            not_decoded=bad,
        )
        landed = write_run(run, root, batch_id)
        write_json_lines(
            landed.filter(F.col("outcome") == "output").select(*FILE_ID, *OUTPUT_FIELDS),
            f"{root}/landed/batch_id={batch_id}",
        )
        own_log_parts.append((batch_id, f"{root}/cache_log/batch_id={batch_id}"))

    return start_query(files, lambda df, n: run_once(df, n, root, enrich_files), checkpoint, trigger)


# -- first-seen deduplication --------------------------------------------------------------


def start_first_seen(messages: DataFrame, *, root: str, checkpoint: str, trigger=None, state_partitions: int | None = None) -> StreamingQuery:
    """Pass each posting on only the first time its uuid is seen, with no time limit.

    A streaming aggregate keeps the lowest ``msg_seq`` per uuid in the state store
    (combined map-side, so a uuid repeated a million times costs one state row); rows
    without a uuid are each their own group. Updated groups are written per batch to
    ``first_seen/batch_id=<n>``; :func:`read_first_seen` takes the lowest per group."""
    root = root.rstrip("/")
    decoded = with_decoded_payload(messages, "payload").filter(F.col("status") == STATUS_OK)
    group = F.coalesce(F.concat(F.lit("u:"), F.col("uuid")), F.concat(F.lit("m:"), F.col("msg_seq").cast("string")))
    firsts = decoded.groupBy(group.alias("group")).agg(
        F.min("msg_seq").alias("msg_seq"), F.min_by("uuid", "msg_seq").alias("uuid")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/first_seen/batch_id={batch_id}")

    return start_query(firsts, batch, checkpoint, trigger, mode="update", state_partitions=state_partitions)


def read_first_seen(spark: SparkSession, root: str) -> DataFrame:
    rows = spark.read.parquet(f"{root.rstrip('/')}/first_seen")
    return rows.groupBy("group").agg(F.min_by("uuid", "msg_seq").alias("uuid"), F.min("msg_seq").alias("msg_seq")) \
        .select("msg_seq", "uuid")


# -- hourly monitor ------------------------------------------------------------------------


def start_hourly_counts(messages: DataFrame, *, root: str, checkpoint: str, trigger=None, state_partitions: int | None = None) -> StreamingQuery:
    """Per UTC hour of ``produced_at``: messages, decoded postings and distinct keys.

    No watermark: a late message still counts, and its hour's figures are revised. State
    is one row per (hour, key) plus the replay filter on ``msg_seq``. Updated rows are
    written per batch to ``hourly/batch_id=<n>``; counts only grow, so
    :func:`read_hourly_counts` takes the largest per (hour, key)."""
    root = root.rstrip("/")
    d = with_decoded_payload(messages.dropDuplicates(["msg_seq"]), "payload")
    keyed = d.select(
        utc_hour_start("produced_at").alias("window_start"),
        F.when(F.col("status") == STATUS_OK, composite_key()).alias("cache_key"),
        (F.col("status") == STATUS_OK).alias("ok"),
    )
    counts = keyed.groupBy("window_start", "cache_key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("ok").alias("decoded")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/hourly/batch_id={batch_id}")

    return start_query(counts, batch, checkpoint, trigger, mode="update", state_partitions=state_partitions)


def read_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = spark.read.parquet(f"{root.rstrip('/')}/hourly")
    latest = rows.groupBy("window_start", "cache_key").agg(
        F.max("messages").alias("messages"), F.max("decoded").alias("decoded")
    )
    return latest.groupBy("window_start").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("decoded").cast("bigint").alias("decoded"),
        F.count("cache_key").cast("bigint").alias("keys"),
    )


# -- the live cache table ------------------------------------------------------------------


def start_cache_table(cache_messages: DataFrame, *, root: str, checkpoint: str, trigger=None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the cache table current as the answer topic streams in.

    The state store holds, per key, the version with the highest ``msg_seq`` seen so far
    (tombstones included, so a late older version cannot revive a deleted key). Each
    batch writes its changed keys to ``changes/batch_id=<n>``: an upsert for a level and a
    delete for a tombstone. :func:`read_cache_table` applies the changes in batch order."""
    root = root.rstrip("/")
    log = tables.cache_log(cache_messages.dropDuplicates(["msg_seq"]))
    latest = log.groupBy("cache_key").agg(
        F.max_by(F.struct("seniority", "msg_seq", "produced_at"), "msg_seq").alias("v")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.select(
            "cache_key",
            F.col("v.seniority").alias("seniority"),
            F.col("v.msg_seq").alias("msg_seq"),
            F.when(F.col("v.seniority").isNull(), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
        ).write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")

    return start_query(latest, batch, checkpoint, trigger, mode="update", state_partitions=state_partitions)


def read_cache_table(spark: SparkSession, root: str) -> DataFrame:
    changes = spark.read.parquet(f"{root.rstrip('/')}/changes")
    last = changes.groupBy("cache_key").agg(
        F.max_by(F.struct("seniority", "msg_seq", "op"), F.struct("msg_seq", "batch_id")).alias("c")
    )
    return last.filter(F.col("c.op") == "upsert").select(
        "cache_key", F.col("c.seniority").alias("seniority"), F.col("c.msg_seq").alias("msg_seq")
    )
