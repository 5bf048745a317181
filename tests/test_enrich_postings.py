"""The batch backfill and the decoder against plain-Python models of the rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from cachewise.plans import postings, topic_reports


def _rows(folder, name, columns):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


def inputs(folder):
    """Messages, their decoded form, the decoded rows, the cache table and the service's levels."""
    msgs = {r["msg_seq"]: r for r in _rows(folder, "job_messages", ["msg_seq", "payload"])}
    decoded = {seq: bf.decode(r["payload"]) for seq, r in msgs.items()}
    log = []
    for r in _rows(folder, "cache_messages", ["msg_seq", "cache_key", "payload"]):
        if r["cache_key"] is None:
            continue
        if r["payload"] is None:
            log.append((r["msg_seq"], r["cache_key"], None))
            continue
        status, f = bf.decode(r["payload"])
        if status == "ok":
            log.append((r["msg_seq"], r["cache_key"], f["seniority"]))
    levels = {r["title"]: (r["seniority"], r["responds"]) for r in _rows(folder, "title_levels", None)}
    ok_rows = [(seq, f) for seq, (status, f) in decoded.items() if status == "ok"]
    return msgs, decoded, ok_rows, bf.latest_table(log), levels


def _model(folder):
    msgs, decoded, ok_rows, table, levels = inputs(folder)
    resolved, requests = bf.enrich_rows(ok_rows, table, levels)
    return msgs, decoded, resolved, requests


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_matches_model(spark, folder):
    msgs, decoded, _, _ = _model(folder)
    got = {r["msg_seq"]: r.asDict() for r in topic_reports.decode_records(spark, folder).collect()}
    assert set(got) == set(msgs)
    for seq, (status, fields) in decoded.items():
        row = got[seq]
        assert row["status"] == status, (seq, msgs[seq]["payload"][:200])
        if status == "ok":
            for f in bf.FIELDS:
                assert row[f] == fields[f], (seq, f, row[f], fields[f])


def test_enrich_postings_matches_model(spark, folder):
    msgs, decoded, resolved, _ = _model(folder)
    out = {r["msg_seq"]: r.asDict() for r in postings.enrich_postings(spark, folder).collect()}
    expected = {seq: v for seq, v in resolved.items() if v[1] != "failed"}
    too_big = set(expected) - set(out)
    for seq in too_big:
        f = decoded[seq][1]
        assert len((f.get("title") or "") + (f.get("company") or "")) > 100_000 or len(msgs[seq]["payload"]) > 1_000_000
    for seq, row in out.items():
        k, resolution, level = expected[seq]
        assert (row["cache_key"], row["resolution"], row["seniority"]) == (k, resolution, level), seq
        fields = decoded[seq][1]
        for f in ("company", "location", "scraped_on", "title", "url", "uuid"):
            assert row[f] == fields[f]


def test_call_stats_count_one_request_per_key(spark, folder):
    _, decoded, resolved, requests = _model(folder)
    stats = postings.call_stats(spark, folder).collect()[0].asDict()
    assert stats["requests"] == requests
    assert stats["messages"] == len(decoded)
    assert stats["decoded"] == sum(1 for s, _ in decoded.values() if s == "ok")
    for r in ("cache", "service", "coalesced", "input", "failed"):
        assert stats[r] == sum(1 for v in resolved.values() if v[1] == r), r
