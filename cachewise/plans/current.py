"""The table of current postings, rebuilt from everything that was ever landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import composite_key
from cachewise.functions.records import POSTING_FIELDS, STATUS_OK
from cachewise.operators.materialize import materialize, scratch_path
from cachewise.plans import context
from cachewise.plans.enrichment import call_log, enrich_typed, service_caller, write_run
from cachewise.plans.landing import file_source_rows, landed_lines
from cachewise.sources.tables import archive_postings

#: Where a record stands: archive, files and topic follow one another, which is also their
#: alphabetical order.
PLACE = ("source", "position", "file_path", "line_no")


def current_postings(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Each posting once, by ``uuid``, as its last record that got a level shows it.

    Archive, landed files and topic go through one run, so a key that several of them lack is asked
    for once. The run's records, rejects with their source and reason included, and the table
    ``current`` are written under ``out_root``."""
    root = out_root or scratch_path(spark, "current-postings")

    def placed(rows: DataFrame, source: str, position, payload, path=F.lit(""), line=F.lit(0)) -> DataFrame:
        return rows.select(
            F.lit(source).alias("source"), position.cast("long").alias("position"), path.alias("file_path"),
            line.cast("int").alias("line_no"), "status", *POSTING_FIELDS,
            F.when(F.col("status") != STATUS_OK, payload).alias("payload"),  # only rejects show it
        )

    archive = archive_postings(spark, folder).withColumn("status", F.lit(STATUS_OK))
    files = file_source_rows(landed_lines(spark, folder))
    records = materialize(
        placed(archive, "archive", F.col("archive_id"), F.lit(None).cast("string"))
        .unionByName(placed(files, "files", F.unix_micros("file_modified"), F.col("line"), F.col("file_path"), F.col("line_no")))
        .unionByName(placed(context.decoded(spark, folder), "topic", F.col("msg_seq"), F.col("payload")))
    )
    run = enrich_typed(
        records.filter(F.col("status") == STATUS_OK),
        context.cache_table(spark, folder),
        service_caller(context.recorded_service(folder), call_log(root, 0)),
        id_cols=PLACE,
        seq=F.struct(*PLACE),
        not_decoded=records.filter(F.col("status") != STATUS_OK),
    )
    output = write_run(run, root, 0).filter((F.col("outcome") == "output") & F.col("uuid").isNotNull())
    # The place comes first, so the largest struct is the last record. The key follows from the other fields.
    shown = [f for f in POSTING_FIELDS if f != "uuid"]
    latest = output.groupBy("uuid").agg(F.max(F.struct(*PLACE, *shown)).alias("p"))
    latest.select("uuid", "p.source", composite_key("p.company", "p.title").alias("cache_key"), *[f"p.{f}" for f in shown]) \
        .write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/current")
    return spark.read.parquet(f"{root}/current")
