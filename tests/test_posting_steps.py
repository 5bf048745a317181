"""Each step of the posting flow, and what a run lands, against the plain-Python model."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from cachewise.plans import cache_reports, landing, postings, topic_reports
from test_enrich_postings import inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(folder):
    return inputs(folder)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _applied(ok_rows, table):
    """``(msg_seq, fields, key, level, hit)`` of every decoded posting after the lookup."""
    for seq, f in ok_rows:
        key = bf.key(f["company"], f["title"])
        hit = table.get(key, 0) != 0
        yield seq, f, key, table[key] if hit else f["seniority"], hit


def _request(f):
    parts = (bf.request_id(f["url"]), f["company"], f["title"])
    return None if None in parts else parts


def test_lookup_and_apply(spark, folder, model):
    _, _, ok_rows, table, _ = model
    applied = list(_applied(ok_rows, table))
    assert _bag(postings.cache_lookup_join(spark, folder)) == Counter((s, k, table.get(k)) for s, _, k, _, _ in applied)
    assert _bag(postings.apply_cached_value(spark, folder)) == Counter(
        (s, k, f["seniority"], level, hit) for s, f, k, level, hit in applied
    )


def test_branches_and_requests(spark, folder, model):
    _, _, ok_rows, table, levels = model
    merged, requests = Counter(), Counter()
    for seq, f, _, level, _ in _applied(ok_rows, table):
        branch, request = "default" if level else "call-api", _request(f)
        if branch == "call-api" and request:
            requests[seq, *request] += 1
            level = bf.service(levels, f["title"])[1] or 0
        merged[seq, branch, level] += 1
    assert _bag(postings.route_branches(spark, folder)) == Counter(x[:2] for x in merged)
    assert _bag(postings.build_requests(spark, folder)) == requests
    assert _bag(postings.merge_branches(spark, folder)) == merged
    assert _bag(postings.filter_enriched(spark, folder)) == Counter(x for x in merged if x[2])


def test_malformed_messages_are_set_aside_as_delivered(spark, folder, model):
    msgs, decoded, *_ = model
    got = _bag(topic_reports.skip_malformed(spark, folder).select("msg_seq", "payload"))
    assert got == Counter((s, msgs[s]["payload"]) for s, (status, _) in decoded.items() if status == "malformed")


def test_cache_log_and_its_rejects(spark, folder, scratch_dir):
    rows = pq.read_table(os.path.join(folder, "cache_messages.parquet")).to_pylist()
    log, rejects = {}, set()
    for r in rows:
        status, f = bf.decode(r["payload"])
        if r["cache_key"] is not None and (r["payload"] is None or status == "ok"):
            log[r["msg_seq"]] = (r["cache_key"], f and f["seniority"])
        else:
            rejects.add(r["msg_seq"])
    target = os.path.join(scratch_dir, f"rejects-{os.path.basename(folder)}")
    got = _bag(cache_reports.cache_log_source(spark, folder, target).select("msg_seq", "cache_key", "seniority"))
    assert got == Counter((seq, *entry) for seq, entry in log.items())
    assert _bag(spark.read.parquet(target).select("msg_seq")) == Counter((seq,) for seq in rejects)


def test_what_a_run_lands(spark, folder, model):
    _, _, ok_rows, table, levels = model
    resolved, _ = bf.enrich_rows(ok_rows, table, levels)
    written = {seq: (k, level) for seq, (k, how, level) in resolved.items() if how == "service"}
    assert _bag(postings.cache_write_back(spark, folder)) == Counter((k, v, seq) for seq, (k, v) in written.items())

    fields = dict(ok_rows)
    records, lines = {}, {}
    for seq, (k, how, level) in resolved.items():
        if how != "failed":
            records[seq] = (k, fields[seq] | {"seniority": level})
            lines[seq] = {"msg_seq": seq, "cache_key": k, "resolution": how} | records[seq][1]
    sent = postings.enriched_sink(spark, folder).collect()
    assert len(sent) == len({r["msg_seq"] for r in sent})
    assert {r["msg_seq"]: (r["key"], json.loads(r["value"])) for r in sent} == {
        seq: record for seq, record in records.items() if seq in {r["msg_seq"] for r in sent}
    }
    small = {seq for seq, (k, f) in records.items() if len((k + json.dumps(f, ensure_ascii=False)).encode()) < 1_040_000}
    assert small <= {r["msg_seq"] for r in sent}
    assert all(len((r["key"] + r["value"]).encode()) <= 1_048_576 for r in sent)

    landed = [r.asDict() for r in postings.file_sink(spark, folder).collect()]
    assert len(landed) == len({r["msg_seq"] for r in landed})
    assert all(lines[r["msg_seq"]] == r for r in landed)
    assert {r["msg_seq"] for r in landed} == {r["msg_seq"] for r in sent}


def test_misses_of_the_archive_share_a_request(spark, folder):
    rows = {r["archive_id"]: r for r in pq.read_table(os.path.join(folder, "posting_archive.parquet")).to_pylist()}
    plan = {}
    for archive_id, r in sorted(rows.items()):
        if not r["seniority"] and _request(r):
            first = plan.setdefault(bf.key(r["company"], r["title"]), [archive_id, *_request(r), 0])
            first[-1] += 1
    assert _bag(landing.coalesce_misses(spark, folder)) == Counter((k, *v) for k, v in plan.items())
