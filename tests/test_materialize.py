"""Disk that stored tables and their shuffles take."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from cachewise.operators.materialize import checkpoint_root, materialize, materialize_last


def _shuffle_files(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def test_shuffle_files_go_when_the_table_is_stored(spark):
    before = _shuffle_files(spark)
    stored = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.monotonic() + 20
    while _shuffle_files(spark) > before and time.monotonic() < until:
        time.sleep(0.2)
    assert _shuffle_files(spark) <= before
    assert sorted(r["count"] for r in stored.collect()) == [142, 143, 143, 143, 143, 143, 143]


def test_only_the_last_table_stays(spark, tables_in):
    before = tables_in(checkpoint_root(spark))
    stored = materialize_last(spark, lambda: materialize(materialize(spark.range(5)).filter("id > 1")).filter("id > 2"))
    assert len(tables_in(checkpoint_root(spark)) - before) == 1
    assert sorted(r["id"] for r in stored.collect()) == [3, 4]
