"""Enrichment runs: decode, resolve, call the service once per missing key, and split
the result into output, rejects, cache answers and call statistics.

:func:`enrich_messages` works on the posting topic (JSON payloads), :func:`enrich_typed`
on already-typed postings (the archive, decoded file lines). Both return a
:class:`RunResult` whose ``records`` hold one row per input record with its outcome.
:func:`write_run` lands the answers for the cache log, then the records once,
partitioned by outcome (``output`` and ``reject`` are the two tables), then the
statistics. Every table sits in a ``batch_id=<n>`` folder that a rerun overwrites whole,
so a replay replaces and never doubles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachewise.functions.keys import composite_key, url_request_id
from cachewise.functions.records import (
    MAX_RECORD_BYTES,
    POSTING_FIELDS,
    POSTING_SCHEMA,
    STATUS_OK,
    encode_posting,
    record_bytes,
    with_decoded_payload,
)
from cachewise.operators.enrich import Enrichment, enrich
from cachewise.operators.inference import ServiceClient, call_service
from cachewise.operators.materialize import materialize

OUTPUT_FIELDS = ("cache_key", *POSTING_FIELDS, "resolution")
STATS_COLUMNS = (
    "batch_id", "messages", "decoded", "cache", "service", "coalesced", "input", "failed",
    "rejected", "requests", "failed_requests",
)


@dataclass
class ServiceOptions:
    """How to reach the service: a client factory, calls at a time in each task, and the load caps."""

    client_factory: Callable[[], ServiceClient]
    batch_size: int = 1
    max_calls_per_second: int | None = None
    concurrency: int | None = None
    in_flight: int = 1


def service_caller(
    options: ServiceOptions, store: Callable[[DataFrame], DataFrame] = materialize
) -> Callable[[DataFrame], DataFrame]:
    """An ``ask`` function for :func:`cachewise.operators.enrich.enrich`: sends the request
    plan and returns the stored answers keyed by ``cache_key``. ``store`` decides where
    the answers are kept (a checkpoint by default, or a call-log table)."""

    def ask(plan: DataFrame) -> DataFrame:
        calls = call_service(
            plan.select("cache_key", "request_id", "company", "title"),
            options.client_factory,
            request_key="cache_key",
            batch_size=options.batch_size,
            max_calls_per_second=options.max_calls_per_second,
            concurrency=options.concurrency,
            in_flight=options.in_flight,
        )
        return store(calls).withColumnRenamed("request_key", "cache_key")

    return ask


def call_log(root: str, batch_id: int) -> Callable[[DataFrame], DataFrame]:
    """A ``store`` for :func:`service_caller` that keeps the calls, failed ones too, as
    ``calls/batch_id=<n>``."""

    def store(calls: DataFrame) -> DataFrame:
        target = f"{root.rstrip('/')}/calls/batch_id={batch_id}"
        calls.write.mode("overwrite").parquet(target)
        return calls.sparkSession.read.parquet(target)

    return store


@dataclass
class RunResult:
    """One run.

    ``records`` has one row per input record: the id columns, ``outcome`` (``output`` or
    ``reject``), ``detail`` (the resolution, or the reject reason ``null_record``,
    ``malformed``, ``failed`` or ``oversized``), ``decoded``, ``resolution``,
    ``cache_key``, the posting fields (final level), ``own_seniority`` and the raw
    ``payload`` of undecodable records.
    """

    enrichment: Enrichment
    records: DataFrame
    id_cols: tuple[str, ...]

    @property
    def output(self) -> DataFrame:
        return self.records.filter(F.col("outcome") == "output").select(*self.id_cols, *OUTPUT_FIELDS)

    @property
    def rejects(self) -> DataFrame:
        return self.records.filter(F.col("outcome") == "reject").select(
            *self.id_cols, F.col("detail").alias("reason"), "cache_key", *POSTING_FIELDS, "payload"
        )

    @property
    def cache_updates(self) -> DataFrame:
        """The non-zero service answers, one per answered key, with the id of its first miss
        (the key's ``service`` row). Read from the per-key answers, not from the rows."""
        a = self.enrichment.answered
        if len(self.id_cols) == 1:
            ids = [F.col("first_seq").alias(self.id_cols[0])]
        else:
            ids = [F.col(f"first_seq.{c}").alias(c) for c in self.id_cols]
        return a.select("cache_key", F.col("seniority").cast("int").alias("seniority"), *ids)

    def stats(self, batch_id: int, records: DataFrame | None = None) -> DataFrame:
        """Call statistics of the run as one row (see :data:`STATS_COLUMNS`)."""
        return run_stats(records if records is not None else self.records, self.enrichment.answers, batch_id)


def run_stats(records: DataFrame, answers: DataFrame, batch_id: int) -> DataFrame:
    o = records.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("decoded")).alias("decoded"),
        *[F.count_if(F.col("resolution") == r).alias(r) for r in ("cache", "service", "coalesced", "input", "failed")],
        F.count_if(F.col("outcome") == "reject").alias("rejected"),
    )
    a = answers.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("seniority").isNull() | (F.col("seniority") == 0)).alias("failed_requests"),
    )
    return o.crossJoin(a).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        *[F.col(c).cast("bigint").alias(c) for c in STATS_COLUMNS[1:]],
    )


def waiting_times() -> Column:
    """A sketch of how long requests waited for their call, in microseconds. It stays small however many
    calls there are, and sketches of several batches can be merged."""
    waited = F.unix_micros("call_finished_at") - F.unix_micros("call_started_at")
    return F.kll_sketch_agg_bigint(waited).alias("waiting_times")


def waiting_time_quantiles(spark, root: str, shares: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """``(share, waited_ms)`` over all batches landed under ``root``: that share of the requests had their
    answer within the time. Reads one row per batch, never the calls. Without any request, no rows."""
    merged = spark.read.parquet(f"{root.rstrip('/')}/stats").filter(F.col("requests") > 0) \
        .agg(F.kll_merge_agg_bigint("waiting_times").alias("sketch"), F.sum("requests").alias("requests"))
    quantiles = [
        F.struct(F.lit(float(s)).alias("share"), (F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(s))) / 1000).alias("waited_ms"))
        for s in shares
    ]
    return merged.filter(F.col("requests") > 0).select(F.inline(F.array(*quantiles)))


def _records(
    e: Enrichment,
    not_decoded: DataFrame | None,
    id_cols: Sequence[str],
    max_record_bytes: int | None,
    carry: Sequence[str],
) -> DataFrame:
    r = e.resolved
    if max_record_bytes is not None:
        too_big = record_bytes(F.col("cache_key"), encode_posting()) > F.lit(max_record_bytes)
    else:
        too_big = F.lit(False)
    detail = (
        F.when(F.col("resolution") == "failed", F.lit("failed"))
        .when(too_big, F.lit("oversized"))
        .otherwise(F.col("resolution"))
    )
    decoded = r.select(
        *id_cols,
        F.when(detail.isin("failed", "oversized"), F.lit("reject")).otherwise(F.lit("output")).alias("outcome"),
        detail.alias("detail"),
        F.lit(True).alias("decoded"),
        "resolution",
        "cache_key",
        *POSTING_FIELDS,
        F.col("own_seniority").cast("int").alias("own_seniority"),
        F.lit(None).cast("string").alias("payload"),
        *carry,
    )
    if not_decoded is None:
        return decoded
    bad = not_decoded.select(
        *id_cols,
        F.lit("reject").alias("outcome"),
        F.col("status").alias("detail"),
        F.lit(False).alias("decoded"),
        F.lit(None).cast("string").alias("resolution"),
        F.lit(None).cast("string").alias("cache_key"),
        *[F.lit(None).cast(POSTING_SCHEMA[f].dataType).alias(f) for f in POSTING_FIELDS],
        F.lit(None).cast("int").alias("own_seniority"),
        F.col("payload").cast("string").alias("payload"),
        *carry,
    )
    return decoded.unionByName(bad)


def enrich_messages(
    messages: DataFrame,
    table: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    *,
    id_col: str = "msg_seq",
    payload: str = "payload",
    max_record_bytes: int | None = MAX_RECORD_BYTES,
    carry: Sequence[str] = (),
) -> RunResult:
    """Enrich distinct posting messages ``(id_col, payload, *carry)`` ordered by ``id_col``.

    Null and undecodable payloads become rejects with reason ``null_record`` or
    ``malformed``; failed rows reason ``failed``; decoded rows whose keyed JSON record
    would exceed ``max_record_bytes`` reason ``oversized``. The decoded rows are
    materialised once, since the plan reads them for the key summary and the final join.
    """
    decoded = materialize(with_decoded_payload(messages.select(id_col, payload, *carry), payload))
    return enrich_decoded(
        decoded, table, ask, id_col=id_col, max_record_bytes=max_record_bytes, carry=carry
    )


def enrich_decoded(
    decoded: DataFrame,
    table: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    *,
    id_col: str = "msg_seq",
    max_record_bytes: int | None = MAX_RECORD_BYTES,
    carry: Sequence[str] = (),
) -> RunResult:
    """:func:`enrich_messages` on messages already decoded (``status``, the posting fields
    and the raw ``payload``)."""
    ok = decoded.filter(F.col("status") == STATUS_OK)
    keyed = ok.withColumn("cache_key", composite_key()).withColumn("request_id", url_request_id()).withColumn(
        "seq", F.col(id_col)
    )
    e = enrich(keyed, table, ask, seq="seq")
    not_ok = decoded.filter(F.col("status") != STATUS_OK)
    return RunResult(e, _records(e, not_ok, [id_col], max_record_bytes, carry), (id_col,))


def enrich_typed(
    postings: DataFrame,
    table: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    *,
    id_cols: Sequence[str],
    seq: Column,
    max_record_bytes: int | None = None,
    not_decoded: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> RunResult:
    """Enrich typed postings (the seven fields plus ``id_cols``) in the order ``seq``.

    ``not_decoded`` optionally carries input records that failed decoding
    (``id_cols, status, payload``) so they are counted and rejected with the rest.
    """
    keyed = (
        postings.withColumn("seniority", F.coalesce(F.col("seniority"), F.lit(0)))
        .withColumn("cache_key", composite_key())
        .withColumn("request_id", url_request_id())
        .withColumn("seq", seq)
    )
    e = enrich(keyed, table, ask, seq="seq")
    return RunResult(e, _records(e, not_decoded, id_cols, max_record_bytes, carry), tuple(id_cols))


def write_run(
    result: RunResult,
    root: str,
    batch_id: int,
    *,
    produced_at: Column | None = None,
    step_hook: Callable[[int, str], None] | None = None,
) -> DataFrame:
    """Land a run under ``root`` as batch ``batch_id`` and return the landed records.

    First ``cache_log/batch_id=<n>/source=service`` gets the non-zero answers (so a
    replay never asks for them again), then ``records/batch_id=<n>`` is written in one
    pass, partitioned by ``outcome``: ``outcome=output`` is the output table and
    ``outcome=reject`` the rejects table. Last come the call statistics in
    ``stats/batch_id=<n>``. Every folder is overwritten whole. ``step_hook(batch_id,
    step)`` is called after each step (``answers``, ``records``, ``stats``); it lets a
    caller observe or interrupt the run. The service answers must already be stored.
    """
    root = root.rstrip("/")
    part = f"batch_id={batch_id}"
    hook = step_hook or (lambda b, s: None)
    ids = list(result.id_cols)
    seq_col = F.col(ids[0]).cast("bigint") if len(ids) == 1 else F.lit(None).cast("bigint")
    result.cache_updates.select(
        "cache_key",
        "seniority",
        seq_col.alias("msg_seq"),
        (produced_at if produced_at is not None else F.current_timestamp()).alias("produced_at"),
    ).write.mode("overwrite").parquet(f"{root}/cache_log/{part}/source=service")
    hook(batch_id, "answers")
    result.records.write.mode("overwrite").option("compression", "zstd").partitionBy("outcome").parquet(f"{root}/records/{part}")
    hook(batch_id, "records")
    landed = result.records.sparkSession.read.parquet(f"{root}/records/{part}")
    answers = result.enrichment.answers
    stats = run_stats(landed, answers, batch_id).drop("batch_id")
    stats.crossJoin(answers.agg(waiting_times())).write.mode("overwrite").parquet(f"{root}/stats/{part}")
    hook(batch_id, "stats")
    return landed


def read_output(spark, root: str, id_cols: Sequence[str]) -> DataFrame:
    """The output table of every landed batch under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/records").filter(F.col("outcome") == "output").select(
        *id_cols, *OUTPUT_FIELDS
    )


def read_rejects(spark, root: str, id_cols: Sequence[str]) -> DataFrame:
    """The rejects table of every landed batch under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/records").filter(F.col("outcome") == "reject").select(
        *id_cols, F.col("detail").alias("reason"), "cache_key", *POSTING_FIELDS, "payload", "batch_id"
    )
