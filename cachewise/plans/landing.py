"""Queries over landed posting files and the typed posting archive.

Every function takes ``(spark, folder)``; see :mod:`cachewise.plans.context`.
``posting_files`` holds the lines of the landed JSON-lines files, one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import composite_key, url_request_id
from cachewise.functions.records import POSTING_FIELDS, STATUS_OK, with_decoded_payload
from cachewise.operators import enrich as ops
from cachewise.operators.cache import extended_log, latest_per_key
from cachewise.operators.materialize import materialize, scratch_path
from cachewise.plans import context
from cachewise.plans.enrichment import (
    OUTPUT_FIELDS,
    RunResult,
    enrich_typed,
    read_output,
    service_caller,
    write_run,
)
from cachewise.sources import tables
from cachewise.sources.files import clean_line, is_blank

FILE_ORDER = ("file_modified", "file_path", "line_no")


def file_order() -> Column:
    """Lines are ordered by landing time, then path, then line number."""
    return F.struct(*[F.col(c) for c in FILE_ORDER])


def decode_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines with ``blank`` and, for non-blank ones, decode ``status`` and fields."""
    cleaned = lines.withColumn("line", clean_line(F.col("line"))).withColumn("blank", is_blank(F.col("line")))
    return with_decoded_payload(cleaned, "line")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``posting_files`` (unique by path and line number)."""
    return (
        tables.read_table(spark, folder, "posting_files")
        .select("file_path", "line_no", "line", "file_modified")
        .dropDuplicates(["file_path", "line_no"])
    )


def file_source_rows(lines: DataFrame) -> DataFrame:
    """One row per non-blank line with its decode status and fields."""
    return decode_lines(lines).filter(~F.col("blank")).select(
        "file_path", "line_no", "status", *POSTING_FIELDS, "line", "file_modified"
    )


def file_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines by outcome, landing time and the date in its folder name."""
    d = decode_lines(landed_lines(spark, folder))
    return d.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("blank")).cast("bigint").alias("blank"),
        F.count_if(~F.col("blank") & (F.col("status") == "ok")).cast("bigint").alias("ok"),
        F.count_if(~F.col("blank") & (F.col("status") == "malformed")).cast("bigint").alias("malformed"),
        F.count_if(~F.col("blank") & (F.col("status") == "null_record")).cast("bigint").alias("null_record"),
        F.max("file_modified").alias("file_modified"),
        F.try_to_date(F.regexp_extract(F.col("file_path"), r"dt=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd").alias(
            "folder_date"
        ),
    )


def enrich_lines(spark: SparkSession, folder: str, rows: DataFrame, table: DataFrame | None = None) -> RunResult:
    """Enrich decoded file lines (``file_source_rows`` output) in landing order."""
    ok = rows.filter(F.col("status") == STATUS_OK)
    bad = rows.filter(F.col("status") != STATUS_OK).select(
        "file_path", "line_no", "status", F.col("line").alias("payload")
    )
    return enrich_typed(
        ok,
        context.cache_table(spark, folder) if table is None else table,
        service_caller(context.recorded_service(folder)),
        id_cols=("file_path", "line_no"),
        seq=file_order(),
        not_decoded=bad,
    )


def enrich_file_lines(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Batch form of the file deployment: every landed line enriched in one run, output
    and rejects (with quarantined line text) written as batch 0."""
    root = out_root or scratch_path(spark, "enrich-files")
    run = enrich_lines(spark, folder, file_source_rows(landed_lines(spark, folder)))
    write_run(run, root, 0)
    return read_output(spark, root, ["file_path", "line_no"])


# -- the archive ---------------------------------------------------------------------------


def archive_run(spark: SparkSession, folder: str, table: DataFrame | None = None) -> RunResult:
    """The archive resolved in ``archive_id`` order; no decoding and no size limit."""
    a = tables.archive_postings(spark, folder)
    return enrich_typed(
        a,
        context.cache_table(spark, folder) if table is None else table,
        service_caller(context.recorded_service(folder)),
        id_cols=("archive_id",),
        seq=F.col("archive_id"),
    )


def enrich_archive_backfill(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Backfill the archive through the cache and the service; output, rejects and
    cache answers written as batch 0."""
    root = out_root or scratch_path(spark, "enrich-archive")
    write_run(archive_run(spark, folder), root, 0)
    return read_output(spark, root, ["archive_id"])


def coalesce_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows that need a request, collapsed to one request per key (the first by
    ``archive_id``), with the number of rows it serves. No cache is consulted."""
    a = tables.archive_postings(spark, folder)
    rows = a.withColumn("cache_key", composite_key()).withColumn("request_id", url_request_id())
    miss = rows.filter(ops.can_request())
    return miss.groupBy("cache_key").agg(
        F.min(F.struct("archive_id", "request_id", "company", "title")).alias("f"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    ).select(
        "cache_key",
        F.col("f.archive_id").alias("first_id"),
        F.col("f.request_id").alias("request_id"),
        F.col("f.company").alias("company"),
        F.col("f.title").alias("title"),
        "rows",
    )


def warm_start_enrich(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Backfill the archive, append its answers to the cache log after the whole topic,
    then enrich the posting topic against that warmed cache."""
    from cachewise.plans.postings import posting_run

    root = out_root or scratch_path(spark, "warm-start")
    backfill = archive_run(spark, folder)
    answers = materialize(
        backfill.cache_updates.select(
            "cache_key", "seniority", F.col("archive_id").alias("msg_seq"), F.lit(0).alias("batch_id"),
            F.current_timestamp().alias("produced_at"),
        )
    )
    answers.drop("batch_id").write.mode("overwrite").parquet(f"{root}/cache_log/batch_id=0/source=service")
    warmed = latest_per_key(extended_log(context.cache_log(spark, folder), answers), order="order")
    run = posting_run(spark, folder, table=warmed)
    landed = write_run(run, root, 1)
    return landed.filter(F.col("outcome") == "output").select("msg_seq", *OUTPUT_FIELDS)
