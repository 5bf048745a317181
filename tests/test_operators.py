"""Operators on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from cachewise.functions.keys import composite_key, url_request_id
from cachewise.functions.records import with_decoded_payload
from cachewise.operators import enrich as ops
from cachewise.operators.answers import fill_from_answers
from cachewise.operators.cache import cache_as_of, compact, latest_per_key
from cachewise.operators.inference import RecordedAnswers, call_service
from cachewise.operators.joins import join_per_key
from cachewise.plans.enrichment import ServiceOptions, enrich_typed, service_caller

# The test clients below travel to Python workers by value; workers cannot import tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_url_request_ids(spark):
    cases = {
        "https://x.io/jobs/abc": "abc",
        "https://x.io/jobs/abc/": "abc",
        "https://x.io/jobs/abc//?r=1#f": "abc",
        "https://x.io/jobs/a%20b": "a b",
        "https://x.io/jobs/a+b": "a+b",
        "https://x.io/jobs/a%2Fb": "b",
        "https://x.io/jobs/abc;v=1": "abc;v=1",
        "https://x.io/caf%C3%A9": "café",
        "ABCDEF": "ABCDEF",
        "https://x.io": "",
        "": "",
        "https://x.io/": "",
        "https://x.io/a b": None,
        "https://x.io/a%zz": None,
        "mailto:a@b.c": None,
        None: None,
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r["url"]: r["rid"] for r in df.select("url", url_request_id("url").alias("rid")).collect()}
    assert got == cases


def test_composite_key_keeps_text_and_writes_null(spark):
    df = spark.createDataFrame([("A_B", "C"), ("A", "B_C"), (None, "CEO"), ("a", "CEO"), ("A", "CEO")], "company string, title string")
    keys = [r[0] for r in df.select(composite_key()).collect()]
    assert keys == ["A_B_C", "A_B_C", "null_CEO", "a_CEO", "A_CEO"]


# Made-up payloads for the decoder's edge rules.
PAYLOADS = [
    ("{}", "ok", 0, None),
    ('{"seniority":null}', "ok", 0, None),
    ('{"seniority":"3"}', "ok", 3, None),
    ('{"seniority":3.7}', "ok", 3, None),
    ('{"seniority":""}', "ok", 0, None),
    ('{"seniority":true}', "malformed", None, None),
    ('{"seniority":99999999999}', "malformed", None, None),
    ('{"company":"A","extra":1}', "malformed", None, None),
    ('{"Company":"A"}', "malformed", None, None),
    ('{"company":12}', "ok", 0, "12"),
    ('{"company":12.50}', "ok", 0, "12.50"),
    ('{"company": 1e3 ,"title":"\\"company\\": 7.0 }"} "company": 8.0', "ok", 0, "1e3"),
    ('{"company":1.50,"title":"company","company":-0.10}', "ok", 0, "-0.10"),
    ('{"company":123456789012345678901234567890123456789012}', "ok", 0, "123456789012345678901234567890123456789012"),
    ('{"company":{"a":1}}', "malformed", None, None),
    ('{"company":"A","company":"B"}', "ok", 0, "B"),
    ('{"company":"A"} x', "ok", 0, "A"),
    ("{'company':'A'}", "malformed", None, None),
    ('[{"company":"A"}]', "malformed", None, None),
    ('{"company":', "malformed", None, None),
    ("", "malformed", None, None),
    ("null", "null_record", None, None),
    (None, "null_record", None, None),
    ('{"company":"caf\\u00e9"}', "ok", 0, "café"),
]


def test_decoder_edge_rules(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PAYLOADS)], "i int, payload string")
    rows = {r["i"]: r for r in with_decoded_payload(df).collect()}
    for i, (payload, status, level, company) in enumerate(PAYLOADS):
        assert rows[i]["status"] == status, payload
        assert rows[i]["seniority"] == level, payload
        if company is not None:
            assert rows[i]["company"] == company, payload


def _log(spark, rows):
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)
    return spark.createDataFrame(
        [(seq, key, level, ts + dt.timedelta(days=seq)) for seq, key, level in rows],
        "msg_seq bigint, cache_key string, seniority int, produced_at timestamp",
    )


def test_latest_per_key_tombstones_and_zeros(spark):
    log = _log(spark, [(1, "a", 3), (2, "a", 5), (1, "b", 3), (2, "b", None), (1, "c", 3), (2, "c", 0),
                       (1, "d", None), (2, "d", 4), (5, None, 7)])
    table = {r["cache_key"]: (r["seniority"], r["msg_seq"]) for r in latest_per_key(log).collect()}
    assert table == {"a": (5, 2), "c": (0, 2), "d": (4, 2)}
    assert {r["cache_key"] for r in compact(log).collect()} == {"a", "d"}
    compacted_twice = {tuple(r) for r in compact(compact(log)).collect()}
    assert compacted_twice == {tuple(r) for r in compact(log).collect()}
    as_of = {r["cache_key"]: r["seniority"] for r in cache_as_of(log, dt.datetime(2026, 1, 2, 12, tzinfo=dt.UTC)).collect()}
    assert as_of == {"a": 3, "b": 3, "c": 3}


def test_a_hot_key_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    rows = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 997).cast("string")).alias("k")
    )
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_per_key(rows, rows.groupBy("k").agg(F.count("seq").alias("n")), "k")
        hot = [r.n for r in joined.collect() if r.k == "hot"]
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert hot == [20_000] * 20_000


def test_any_table_is_filled_through_its_own_keys(spark):
    # Made-up parcels: zone 9 gets no response, and 0 is an answer like any other.
    parcels = spark.createDataFrame([(1, 0, "a", "x"), (2, 0, "a", "x"), (3, 9, "a", "x"), (4, None, "a", "x"), (5, 7, "b", "x")],
                                    "id int, zone int, size string, note string")
    log = spark.createDataFrame([(7, "b", 70, 1)], "zone int, size string, price int, answered_in int")
    asked = []

    def ask(requests):
        asked.extend((r.zone, r["size"]) for r in requests.collect())
        return requests.filter("zone <> 9").withColumn("price", F.col("zone") * 10)

    filled = fill_from_answers(parcels, log, ask, keys=("zone", "size"), value="price", run=2, null_on_hit=("note",))
    assert {r.id: (r.price, r.answered_in, r.resolution, r.note) for r in filled.rows.collect()} == {
        1: (0, 2, "service", "x"), 2: (0, 2, "service", "x"), 3: (None, None, "no_response", "x"),
        4: (None, None, "null_key", "x"), 5: (70, 1, "cache", None),
    }
    assert sorted(asked) == [(0, "a"), (9, "a")]


class _Recorder(RecordedAnswers):
    """Made-up answers: level = length of the title; one title never answers."""

    def __init__(self):
        super().__init__({"silent": (1, False)})

    def infer(self, requests):
        return [{"uuid": r["uuid"], "seniority": len(r["title"])} for r in requests if r["title"] != "silent"]


def test_batched_calls_keep_ids_distinct_and_match_by_id(spark):
    reqs = spark.createDataFrame(
        [(f"k{i}", "" if i % 4 == 0 else f"id{i % 7}", "c", "t" * (i % 5 + 1)) for i in range(60)]
        + [("quiet", "q", "c", "silent")],
        "cache_key string, request_id string, company string, title string",
    ).repartition(3)
    calls = call_service(reqs, _Recorder, batch_size=10).collect()
    by_call = {}
    for r in calls:
        by_call.setdefault(r["call_id"], []).append(r["request_id"])
    assert all(len(ids) <= 10 and len(ids) == len(set(ids)) for ids in by_call.values())
    answers = {r["request_key"]: (r["seniority"], r["answered"]) for r in calls}
    assert answers["quiet"] == (None, False)
    for i in range(60):
        assert answers[f"k{i}"] == (i % 5 + 1, True)


def test_rate_cap_holds_over_every_second(spark):
    reqs = spark.createDataFrame(
        [(f"k{i}", f"id{i}", "c", "title") for i in range(120)], "cache_key string, request_id string, company string, title string"
    )
    calls = call_service(reqs, _Recorder, batch_size=1, max_calls_per_second=20, concurrency=4).collect()
    starts = sorted(r["call_started_at"].timestamp() for r in calls)
    assert len(starts) == 120
    for i, t in enumerate(starts):
        assert sum(1 for u in starts[i:] if u < t + 1.0) <= 20
    tasks = {r["call_id"] >> 32 for r in calls}
    assert len(tasks) <= 4


def _postings(spark, rows):
    return spark.createDataFrame(
        rows, "seq bigint, company string, location string, seniority int, scraped_on bigint, title string, url string, uuid string"
    )


def test_cold_key_is_asked_once_and_shared(spark):
    # Made-up postings of one cold key with own levels 4, 0, 4; the service answers 2.
    p = _postings(spark, [(1, "A", "x", 4, 1, "tt", "https://j.test/1", "u1"),
                          (2, "A", "x", 0, 2, "tt", "https://j.test/2", "u2"),
                          (3, "A", "x", 4, 3, "tt", "https://j.test/3", "u3")])
    empty = spark.createDataFrame([], "cache_key string, seniority int, msg_seq bigint, produced_at timestamp")
    run = enrich_typed(p, empty, service_caller(ServiceOptions(_Recorder)), id_cols=("seq",), seq=F.col("seq"))
    got = {r["seq"]: (r["resolution"], r["seniority"]) for r in run.output.collect()}
    assert got == {1: ("input", 4), 2: ("service", 2), 3: ("coalesced", 2)}
    assert run.enrichment.answers.count() == 1


def test_shared_request_ids_get_their_own_answers(spark):
    p = _postings(spark, [(1, "A", "x", 0, 1, "t", "https://j.test/same", "u1"),
                          (2, "B", "x", 0, 2, "ttt", "https://k.test/same", "u2")])
    empty = spark.createDataFrame([], "cache_key string, seniority int, msg_seq bigint, produced_at timestamp")
    svc = ServiceOptions(_Recorder, batch_size=10)
    run = enrich_typed(p, empty, service_caller(svc), id_cols=("seq",), seq=F.col("seq"))
    assert {r["seq"]: r["seniority"] for r in run.output.collect()} == {1: 1, 2: 3}


class _Broken:
    """A made-up client whose every call fails."""

    def infer(self, requests):
        raise ConnectionError("service down")


def test_failed_calls_reject_and_write_nothing(spark):
    p = _postings(spark, [(1, "A", "x", 0, 1, "t", "https://j.test/1", "u1"),
                          (2, "B", "x", 5, 2, "t", "https://j.test/2", "u2")])
    empty = spark.createDataFrame([], "cache_key string, seniority int, msg_seq bigint, produced_at timestamp")
    run = enrich_typed(p, empty, service_caller(ServiceOptions(_Broken)), id_cols=("seq",), seq=F.col("seq"))
    assert {r["seq"]: r["resolution"] for r in run.output.collect()} == {2: "input"}
    assert [r["reason"] for r in run.rejects.collect()] == ["failed"]
    assert run.cache_updates.count() == 0
    assert run.enrichment.answers.collect()[0]["error"].startswith("ConnectionError")


@pytest.mark.parametrize("cached", [3, 0])
def test_hit_overrides_own_level_but_cached_zero_is_a_miss(spark, cached):
    p = _postings(spark, [(1, "A", "x", 6, 1, "tt", "https://j.test/1", "u1")])
    table = spark.createDataFrame([("A_tt", cached, 1, None)], "cache_key string, seniority int, msg_seq bigint, produced_at timestamp")
    applied = ops.apply_cached_value(
        ops.lookup(p.withColumn("cache_key", composite_key()), table)
    ).collect()[0]
    assert applied["hit"] == (cached != 0)
    assert applied["seniority"] == (cached if cached else 6)


class _Slow:
    """Answers after a tenth of a second, whoever asks."""

    def infer(self, requests):
        import time

        time.sleep(0.1)
        return [{"uuid": r["uuid"], "seniority": len(r["title"])} for r in requests]


def test_calls_in_flight_overlap_in_a_task(spark):
    reqs = spark.createDataFrame([(str(i), f"id{i}", "c", "t" * (i % 5)) for i in range(40)], "cache_key string, request_id string, company string, title string")
    calls = call_service(reqs, _Slow, concurrency=8, in_flight=8).collect()
    assert {(r.request_key, r.seniority) for r in calls} == {(str(i), i % 5) for i in range(40)}
    events = sorted([(r.call_started_at, 1) for r in calls] + [(r.call_finished_at, -1) for r in calls])
    open_calls = [sum(step for _, step in events[: i + 1]) for i in range(len(events))]
    assert 4 <= max(open_calls) <= 8
    assert (events[-1][0] - events[0][0]).total_seconds() < 2  # one after the other they would take 4
