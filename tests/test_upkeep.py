"""Seeding a cache, taking answers back, and waiting times over several batches."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from cachewise.operators.cache import latest_per_key
from cachewise.plans import context, postings, upkeep
from cachewise.plans.enrichment import waiting_time_quantiles, waiting_times
from cachewise.sources import tables


def test_seed_answers_every_archived_key(spark, small, scratch_dir):
    newest, levels = {}, {}
    for r in spark.read.parquet(f"{small}/posting_archive.parquet").collect():
        if r["company"] is not None and r["title"] is not None and r["seniority"]:
            k = bf.key(r["company"], r["title"])
            newest[k] = max(newest.get(k, (-1, 0)), (r["archive_id"], r["seniority"]))
            levels.setdefault(k, set()).add(r["seniority"])
    served = {r["cache_key"]: r["count"] for r in context.keyed(spark, small).groupBy("cache_key").count().collect()}
    got = {tuple(r) for r in upkeep.cache_seed(spark, small, scratch_dir).collect()}
    assert got == {(k, level, i, served.get(k, 0)) for k, (i, level) in newest.items()}

    table = latest_per_key(tables.cache_log(spark.read.parquet(f"{scratch_dir}/answers")))
    assert {(r["cache_key"], r["seniority"]) for r in table.collect()} == {(k, level) for k, (_, level) in newest.items()}
    listed = {r["cache_key"]: r["levels"] for r in spark.read.parquet(f"{scratch_dir}/disagreements").collect()}
    assert listed == {k: sorted(v) for k, v in levels.items() if len(v) > 1}
    asked = postings.posting_run(spark, small, table=table).enrichment.requests.select("cache_key").collect()
    assert not {r["cache_key"] for r in asked} & newest.keys()


def _levels(run):
    return {r["msg_seq"]: (r["cache_key"], r["seniority"]) for r in run.output.select("msg_seq", "cache_key", "seniority").collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recalled_answers_leave_no_trace(spark, data_root, folder, scratch_dir):
    folder = f"{data_root}/{folder}"
    log = context.cache_log(spark, folder)
    start, end = (F.lit(datetime(2026, m, 1, tzinfo=UTC)) for m in (2, 3))
    recalled = (F.col("produced_at") >= start) & (F.col("produced_at") < end)
    old = _levels(postings.posting_run(spark, folder))
    new = _levels(postings.posting_run(spark, folder, table=latest_per_key(log.filter(~recalled))))
    nothing = (None, None)
    expected = {
        (i, old.get(i, new.get(i))[0], old.get(i, nothing)[1], new.get(i, nothing)[1])
        for i in old.keys() | new.keys() if old.get(i, nothing)[1] != new.get(i, nothing)[1]
    }
    rows = upkeep.cache_rollback(spark, folder, scratch_dir)
    assert expected and {tuple(r) for r in rows.collect()} == expected

    landed = postings.run_records(spark, folder, scratch_dir)
    assert {r["msg_seq"]: (r["cache_key"], r["seniority"]) for r in landed.filter("outcome = 'output'").collect()} == new
    assert landed.count() == landed.select("msg_seq").distinct().count() == context.messages(spark, folder).count()
    assert spark.read.parquet(f"{scratch_dir}/recalled").count() == log.filter(recalled).count()
    kept = {r["cache_key"] for r in latest_per_key(log.filter(~recalled)).filter("seniority != 0").collect()}
    asked = spark.read.parquet(f"{scratch_dir}/calls").filter("batch_id = 1").collect()
    assert not kept & {r["request_key"] for r in asked}


def test_waiting_times_of_several_batches(spark, scratch_dir):
    # Made-up calls of 1 to 1000 ms in two batches, and a batch without calls.
    for batch, ids in enumerate([spark.range(1, 401), spark.range(401, 1001), spark.range(0)]):
        calls = ids.select(F.timestamp_micros(F.lit(0)).alias("call_started_at"), F.timestamp_micros(F.col("id") * 1000).alias("call_finished_at"))
        calls.agg(waiting_times(), F.count(F.lit(1)).alias("requests")).write.parquet(f"{scratch_dir}/stats/batch_id={batch}")
    got = {r["share"]: r["waited_ms"] for r in waiting_time_quantiles(spark, scratch_dir).collect()}
    assert got == {s: pytest.approx(1000 * s, abs=30) for s in (0.5, 0.9, 0.99)}
