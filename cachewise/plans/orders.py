"""Delivery days of orders from a carrier's service, asked once per customer and priority."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.operators.answers import fill_from_answers
from cachewise.operators.materialize import scratch_path
from cachewise.sources.tables import read_table

KEYS = ("o_custkey", "o_orderpriority")
SECOND_RUN_FROM = dt.date(1998, 1, 1)


def carrier_answers(customer: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A stand-in for the carrier: the customer's nation number, one day more unless urgent, and no
    response for customers without a nation."""
    nations = customer.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    more = F.when(F.col("o_orderpriority") == "1-URGENT", 0).otherwise(1)
    return lambda requests: requests.join(nations, "o_custkey").select(*KEYS, (F.col("c_nationkey") + more).cast("long").alias("days"))


def enrich_orders(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Orders with their delivery days and the run whose request brought the answer.

    Two runs share one log of answers: the orders before 1998, then all others. Each writes
    ``answers``, ``orders`` (with the rejects as ``rejected=true``) and ``stats`` under ``out_root``."""
    root = out_root or scratch_path(spark, "orders")
    orders = read_table(spark, folder, "orders").select("o_orderkey", *KEYS, "o_orderdate")
    ask = carrier_answers(read_table(spark, folder, "customer"))
    early = F.coalesce(F.col("o_orderdate") < F.lit(SECOND_RUN_FROM), F.lit(False))
    log = spark.createDataFrame([], "o_custkey long, o_orderpriority string, days long, answered_in int")
    for run, part in enumerate((orders.filter(early), orders.filter(~early)), start=1):
        filled = fill_from_answers(part, log, ask, keys=KEYS, value="days", run=run)
        filled.answers.write.mode("overwrite").parquet(f"{root}/answers/run={run}")
        rejected = F.col("resolution").isin("null_key", "no_response")
        filled.rows.withColumn("rejected", rejected).write.mode("overwrite").partitionBy("rejected").parquet(f"{root}/orders/run={run}")
        landed = spark.read.parquet(f"{root}/orders/run={run}")
        landed.agg(
            F.count(F.lit(1)).alias("orders"), F.count_if(F.col("resolution") == "cache").alias("hits"),
            F.lit(filled.requests.count()).alias("requests"),
        ).write.mode("overwrite").parquet(f"{root}/stats/run={run}")
        log = spark.read.parquet(f"{root}/answers").drop("run")
    return spark.read.parquet(f"{root}/orders").filter(~F.col("rejected")).select("o_orderkey", "days", "answered_in")
