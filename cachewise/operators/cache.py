"""The cache of earlier answers: a keyed, append-only log turned into a table.

The log has one row per version: ``(msg_seq, cache_key, seniority, produced_at)`` with a
null ``seniority`` for a tombstone. All operators here are aggregates keyed by
``cache_key``; they combine on the map side, so a key with many versions never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachewise.functions.keys import utc_day


def latest_per_key(
    log: DataFrame, keys: DataFrame | None = None, *, order: str = "msg_seq"
) -> DataFrame:
    """The table view of a log: per key, the version with the highest ``msg_seq``.

    A tombstone as the latest version removes the key (it hides only older versions; a
    later version brings the key back). A latest level of 0 is kept; null keys are dropped. When ``keys`` is
    given, the log is first cut to those keys. ``order`` names the ordering column (a struct such as ``(batch_id,
    msg_seq)`` orders a topic followed by appended answers). Returns ``(cache_key,
    seniority, msg_seq, produced_at)``.
    """
    log = log.filter(F.col("cache_key").isNotNull())
    if keys is not None:
        log = log.join(keys.select("cache_key"), "cache_key", "left_semi")
    latest = log.groupBy("cache_key").agg(
        F.max_by(F.struct("seniority", "msg_seq", "produced_at"), order).alias("v")
    )
    return latest.filter(F.col("v.seniority").isNotNull()).select(
        "cache_key",
        F.col("v.seniority").alias("seniority"),
        F.col("v.msg_seq").alias("msg_seq"),
        F.col("v.produced_at").alias("produced_at"),
    )


def extended_log(base: DataFrame, appended: DataFrame | None) -> DataFrame:
    """A topic log followed by appended answer batches, with an ``order`` column
    ``(batch_id, msg_seq)``; topic rows sort first (batch -1), in ``msg_seq`` order."""
    cols = ["cache_key", "seniority", "msg_seq", "produced_at"]
    out = base.select(*cols, F.struct(F.lit(-1).cast("bigint").alias("b"), F.col("msg_seq").alias("s")).alias("order"))
    if appended is not None:
        out = out.unionByName(
            appended.select(
                *cols, F.struct(F.col("batch_id").cast("bigint").alias("b"), F.col("msg_seq").alias("s")).alias("order")
            )
        )
    return out


def live_entries(table: DataFrame) -> DataFrame:
    """Entries that answer a lookup: a latest level of 0 counts as no entry."""
    return table.filter(F.col("seniority") != 0)


def cache_as_of(log: DataFrame, cutoff) -> DataFrame:
    """The table as it stood at ``cutoff``: versions produced at or after it do not exist,
    whatever their ``msg_seq``."""
    return latest_per_key(log.filter(F.col("produced_at") < F.lit(cutoff).cast("timestamp")))


def compact(log: DataFrame) -> DataFrame:
    """Live entries only, one row per key, in log layout: compacting twice changes
    nothing, and every lookup answers as it did against the full log."""
    return live_entries(latest_per_key(log)).select("cache_key", "seniority", "msg_seq", "produced_at")


def key_history(log: DataFrame) -> DataFrame:
    """Per key: versions, tombstones, cached zeros, first and last ``msg_seq``, and the
    state of the latest version (``deleted``, ``zero`` or ``live``)."""
    agg = log.groupBy("cache_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("seniority").isNull()).alias("tombstones"),
        F.count_if(F.col("seniority") == 0).alias("zeros"),
        F.min("msg_seq").alias("first_seq"),
        F.max("msg_seq").alias("last_seq"),
        F.max_by(F.col("seniority"), F.col("msg_seq")).alias("_latest"),
    )
    state = (
        F.when(F.col("_latest").isNull(), F.lit("deleted"))
        .when(F.col("_latest") == 0, F.lit("zero"))
        .otherwise(F.lit("live"))
    )
    return agg.select(
        "cache_key",
        F.col("versions").cast("bigint"),
        F.col("tombstones").cast("bigint"),
        F.col("zeros").cast("bigint"),
        "first_seq",
        "last_seq",
        state.alias("state"),
    )


def conflicts(log: DataFrame) -> DataFrame:
    """Keys whose non-tombstone versions carry two or more distinct non-zero levels."""
    agg = log.groupBy("cache_key").agg(
        F.array_sort(F.collect_set(F.when(F.col("seniority") != 0, F.col("seniority")))).alias("levels"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.col("seniority"), F.col("msg_seq")).alias("latest"),
    )
    return agg.filter(F.size("levels") >= 2).select(
        "cache_key", "levels", F.col("versions").cast("bigint"), F.col("latest").cast("int")
    )


def growth(log: DataFrame) -> DataFrame:
    """Per UTC day: versions written, keys first seen, and the running key count.

    A key is new on the day of its lowest-``msg_seq`` version. The running sum is over
    days, a table of a few hundred rows per year, so one ordered window is cheap.
    """
    from pyspark.sql import Window

    versions = log.groupBy(utc_day("produced_at").alias("day")).agg(F.count(F.lit(1)).alias("versions"))
    firsts = (
        log.groupBy("cache_key")
        .agg(F.min_by("produced_at", "msg_seq").alias("first_at"))
        .groupBy(utc_day("first_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_keys"))
    )
    days = versions.join(firsts, "day", "full").fillna(0, ["versions", "new_keys"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "day",
        F.col("versions").cast("bigint"),
        F.col("new_keys").cast("bigint"),
        F.sum("new_keys").over(w).cast("bigint").alias("cumulative_keys"),
    )


def merge_answers(table: DataFrame, answers: DataFrame) -> DataFrame:
    """Apply a run's answers ``(cache_key, seniority)`` after the whole log: the merged
    table of live entries, with ``source`` ``log`` or ``service``."""
    upd = answers.select("cache_key", F.col("seniority").alias("_new"))
    merged = table.select("cache_key", F.col("seniority").alias("_old")).join(upd, "cache_key", "full")
    return merged.select(
        "cache_key",
        F.coalesce("_new", "_old").alias("seniority"),
        F.when(F.col("_new").isNotNull(), F.lit("service")).otherwise(F.lit("log")).alias("source"),
    ).filter(F.col("seniority").isNotNull() & (F.col("seniority") != 0))
