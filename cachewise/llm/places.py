"""Places of rows in an order over a whole table, without a task that holds all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachewise.operators.materialize import materialize


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows, stored, with their ``place`` in the order, from 0. Equal rows are numbered in any
    order. Rows are dealt into ranges, and each range is numbered on from those before it."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return materialize(
        dealt.withColumn("_inside", inside).join(before, "_part")
        .withColumn("place", F.col("_before") + F.col("_inside") - 1).drop("_part", "_inside", "_before")
    )
