"""Read-through cache enrichment: give every posting a level, asking once per missing key.

Rows come in with an order column ``seq`` (any orderable type, a struct included), a
``cache_key``, a ``request_id`` and their own ``seniority`` (0 = unknown). A row takes
the first resolution that applies:

``cache``
    the key has a live entry (non-zero latest level): use it, even over the row's own level;
``service``
    the row is the key's *first miss* (lowest ``seq`` with level 0 and non-null company,
    title and request id) and the service answered non-zero: use the answer;
``coalesced``
    a later row of a key that has a ``service`` row: share that answer;
``input``
    the row has its own non-zero level (negative included): keep it;
``failed``
    anything else.

The plan is built from aggregates keyed by ``cache_key`` (which combine map-side, so a hot
key never sits whole in one task) and one join of the rows back to one row per key,
which splits hot keys (:func:`cachewise.operators.joins.join_per_key`). Only distinct
missing keys reach the service, and the answers are materialised before they are read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachewise.operators.joins import join_per_key
from cachewise.operators.materialize import materialize

RESOLUTIONS = ("cache", "service", "coalesced", "input", "failed")


def can_request(df: DataFrame | None = None) -> Column:
    """A row can form a service request: own level 0 and non-null company, title and id."""
    return (
        (F.col("seniority") == 0)
        & F.col("company").isNotNull()
        & F.col("title").isNotNull()
        & F.col("request_id").isNotNull()
    )


def summarize_keys(rows: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per key: ``rows`` (row count) and ``first_miss``, the struct
    ``(seq, request_id, company, title)`` of the key's first miss (null if none)."""
    miss = F.when(can_request(), F.struct(F.col(seq).alias("seq"), "request_id", "company", "title"))
    return rows.groupBy("cache_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(miss).alias("first_miss"),
    )


def lookup(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Left-join rows to the cache table by key: ``cached_seniority`` is the key's latest
    level (0 included) or null without a live version. One row out per row in."""
    return join_per_key(rows, table.select("cache_key", F.col("seniority").alias("cached_seniority")), "cache_key")


def apply_cached_value(looked_up: DataFrame) -> DataFrame:
    """``hit`` when the cached level is non-null and non-zero; the level is then replaced,
    otherwise the row's own level is kept. ``own_seniority`` keeps the row's level."""
    hit = F.coalesce(F.col("cached_seniority") != 0, F.lit(False))
    return (
        looked_up.withColumn("own_seniority", F.col("seniority"))
        .withColumn("hit", hit)
        .withColumn("seniority", F.when(hit, F.col("cached_seniority")).otherwise(F.col("own_seniority")))
    )


def route_branches(applied: DataFrame) -> DataFrame:
    """``branch``: ``call-api`` for level 0, ``default`` for any other level."""
    return applied.withColumn(
        "branch", F.when(F.col("seniority") == 0, F.lit("call-api")).otherwise(F.lit("default"))
    )


def plan_requests(summary: DataFrame, table: DataFrame) -> DataFrame:
    """Keys without a live entry that have a first miss, with the request that miss sends:
    ``(cache_key, first_seq, request_id, company, title)``."""
    live = table.filter(F.col("seniority") != 0).select("cache_key")
    return (
        summary.filter(F.col("first_miss").isNotNull())
        .join(live, "cache_key", "left_anti")
        .select(
            "cache_key",
            F.col("first_miss.seq").alias("first_seq"),
            F.col("first_miss.request_id").alias("request_id"),
            F.col("first_miss.company").alias("company"),
            F.col("first_miss.title").alias("title"),
        )
    )


def resolution_columns(seq: str = "seq") -> tuple[Column, Column]:
    """(resolution, level) of a row joined to its key's ``entry``, ``first_seq`` and
    non-zero ``answer``."""
    has_entry = F.col("entry").isNotNull()
    answered = F.col("answer").isNotNull()
    resolution = (
        F.when(has_entry, F.lit("cache"))
        .when(answered & (F.col(seq) == F.col("first_seq")), F.lit("service"))
        .when(answered & (F.col(seq) > F.col("first_seq")), F.lit("coalesced"))
        .when(F.col("seniority") != 0, F.lit("input"))
        .otherwise(F.lit("failed"))
    )
    level = (
        F.when(has_entry, F.col("entry"))
        .when(answered & (F.col(seq) >= F.col("first_seq")), F.col("answer"))
        .when(F.col("seniority") != 0, F.col("seniority"))
    )
    return resolution, level


@dataclass
class Enrichment:
    """The pieces of one enrichment run.

    ``resolved`` has every input row with ``own_seniority``, ``resolution`` and the final
    ``seniority`` (null when failed); ``requests`` is the request plan; ``answers`` the
    materialised service answers, one per requested key; ``answered`` the keys answered
    non-zero, ``(cache_key, seniority, first_seq)``: the rows the cache log gains.
    """

    resolved: DataFrame
    requests: DataFrame
    answers: DataFrame
    summary: DataFrame
    answered: DataFrame


def enrich(
    rows: DataFrame,
    table: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    *,
    seq: str = "seq",
) -> Enrichment:
    """Resolve every row against the cache ``table`` (``latest_per_key`` output) and the
    service.

    ``ask`` takes the request plan and returns materialised answers
    ``(cache_key, seniority, answered, ...)``, one per planned key; it is called once.
    """
    summary = materialize(summarize_keys(rows, seq))
    # One row per key; the plan, the entries and the answered keys all read it.
    table = materialize(table.select("cache_key", "seniority"))
    requests = plan_requests(summary, table)
    answers = ask(requests)
    entries = table.filter(F.col("seniority") != 0).select("cache_key", F.col("seniority").alias("entry"))
    good = answers.filter(F.col("seniority").isNotNull() & (F.col("seniority") != 0)).select(
        "cache_key", F.col("seniority").alias("answer")
    )
    per_key = (
        summary.select("cache_key", F.col("first_miss.seq").alias("first_seq"))
        .join(entries, "cache_key", "left")
        .join(good, "cache_key", "left")
    )
    joined = join_per_key(rows, per_key, "cache_key")
    resolution, level = resolution_columns(seq)
    resolved = (
        joined.withColumn("own_seniority", F.col("seniority"))
        .withColumn("resolution", resolution)
        .withColumn("seniority", level.cast("int"))
        .drop("entry", "answer", "first_seq")
    )
    answered = requests.select("cache_key", "first_seq").join(
        good.select("cache_key", F.col("answer").alias("seniority")), "cache_key"
    )
    return Enrichment(resolved=resolved, requests=requests, answers=answers, summary=summary, answered=answered)


def rows_covered(rows: DataFrame, requests: DataFrame, seq: str = "seq") -> DataFrame:
    """Per planned key, the rows with own level 0 at or after its first miss (the rows
    the one answer would serve)."""
    zero = rows.filter(F.col("seniority") == 0).select("cache_key", F.col(seq).alias("_seq"))
    joined = join_per_key(zero, requests.select("cache_key", "first_seq"), "cache_key", "inner")
    counted = (
        joined.filter(F.col("_seq") >= F.col("first_seq"))
        .groupBy("cache_key")
        .agg(F.count(F.lit(1)).alias("rows_covered"))
    )
    return requests.join(counted, "cache_key", "left").withColumn(
        "rows_covered", F.coalesce(F.col("rows_covered"), F.lit(0)).cast("bigint")
    )
