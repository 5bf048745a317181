"""Spreading of service calls, long chains of links, oversized records and odd file names."""

from __future__ import annotations

import os
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from cachewise.operators.inference import call_service
from cachewise.plans.identity import connected_groups
from cachewise.plans.landing import file_intake_report
from cachewise.streaming.sinks import keyed_records, oversized_records


cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Answering:
    """A made-up client that answers 1 to everything."""

    def infer(self, requests):
        return [{"uuid": r["uuid"], "seniority": 1} for r in requests]


def test_calls_run_in_several_tasks_by_default(spark):
    requests = spark.range(200).select(
        F.col("id").cast("string").alias("cache_key"), F.col("id").cast("string").alias("request_id"),
        F.lit("c").alias("company"), F.lit("t").alias("title"),
    )
    calls = call_service(requests, _Answering).collect()
    assert len(calls) == 200
    assert len({r["call_id"] >> 32 for r in calls}) > 1


def test_a_long_chain_is_one_group(spark):
    # Made-up messages: each shares its uuid with the one before or its request id with the next.
    rows = [(i, f"u{i // 2}", f"r{(i + 1) // 2}") for i in range(150)] + [(900, None, ""), (901, None, None)]
    got = {r["msg_seq"]: r["group_seq"] for r in connected_groups(spark.createDataFrame(rows, "msg_seq long, uuid string, request_id string")).collect()}
    assert got == {i: 0 for i in range(150)} | {900: 900, 901: 901}


def test_oversized_records_are_set_aside(spark):
    fields = "msg_seq long, cache_key string, company string, location string, seniority int, scraped_on long, title string, url string, uuid string"
    output = spark.createDataFrame([(1, "k", "c", "l", 1, 1, "t", "u", "i"), (2, "k", "c" * 500, "l", 1, 1, "t", "u", "i")], fields)
    assert [r["msg_seq"] for r in keyed_records(output, max_bytes=300).collect()] == [1]
    assert [(r["msg_seq"], r["reason"]) for r in oversized_records(output, max_bytes=300).collect()] == [(2, "oversized")]


def test_files_outside_date_folders_are_reported(spark, scratch_dir):
    rows = [("landing/x.jsonl", 1, "{}"), ("landing/dt=2026-03-02/y.jsonl", 1, "{}")]
    spark.createDataFrame(rows, "file_path string, line_no int, line string").withColumn(
        "file_modified", F.current_timestamp()
    ).write.parquet(f"{scratch_dir}/posting_files.parquet")
    dates = {r["file_path"]: str(r["folder_date"]) for r in file_intake_report(spark, scratch_dir).collect()}
    assert dates == {"landing/x.jsonl": "None", "landing/dt=2026-03-02/y.jsonl": "2026-03-02"}
