"""Reports and sketches against plain-Python versions of the same questions."""

from __future__ import annotations

import collections
import json
import os
import unicodedata

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from cachewise.plans import cache_reports, identity, model, postings, sketches, topic_reports


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def decoded(folder):
    rows = pq.read_table(os.path.join(folder, "job_messages.parquet"), columns=["msg_seq", "payload", "produced_at"]).to_pylist()
    out = {}
    for r in rows:
        status, f = bf.decode(r["payload"])
        if status == "ok":
            out[r["msg_seq"]] = dict(f, produced_at=r["produced_at"], key=bf.key(f["company"], f["title"]), rid=bf.request_id(f["url"]))
    return out


def _cache_table(folder):
    log = []
    distinct = {r["msg_seq"]: r for r in pq.read_table(
        os.path.join(folder, "cache_messages.parquet"), columns=["msg_seq", "cache_key", "payload"]
    ).to_pylist()}
    for r in distinct.values():
        if r["cache_key"] is None:
            continue
        if r["payload"] is None:
            log.append((r["msg_seq"], r["cache_key"], None))
        else:
            status, f = bf.decode(r["payload"])
            if status == "ok":
                log.append((r["msg_seq"], r["cache_key"], f["seniority"]))
    return log, bf.latest_table(log)


def test_hot_keys_top(spark, folder, decoded):
    counts = collections.Counter(r["key"] for r in decoded.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r["rank"], r["cache_key"], r["messages"]) for r in topic_reports.hot_keys_top(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(ranked)]


def test_request_plan(spark, folder, decoded):
    _, table = _cache_table(folder)
    first = {}
    for seq in sorted(decoded):
        r = decoded[seq]
        if table.get(r["key"], 0) != 0 or r["key"] in first:
            continue
        if r["seniority"] == 0 and r["company"] is not None and r["title"] is not None and r["rid"] is not None:
            first[r["key"]] = seq
    covered = collections.Counter(
        r["key"] for seq, r in decoded.items() if r["key"] in first and r["seniority"] == 0 and seq >= first[r["key"]]
    )
    got = {r["cache_key"]: (r["first_seq"], r["request_id"], r["rows_covered"]) for r in postings.request_plan(spark, folder).collect()}
    assert got == {k: (s, decoded[s]["rid"], covered[k]) for k, s in first.items()}


def test_identity_groups(spark, folder, decoded):
    parent = {s: s for s in decoded}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for seq in sorted(decoded):
        r = decoded[seq]
        for node in (("u", r["uuid"]) if r["uuid"] is not None else None, ("r", r["rid"]) if r["rid"] else None):
            if node is None:
                continue
            if node in owner:
                a, b = find(owner[node]), find(seq)
                parent[max(a, b)] = min(a, b)
            else:
                owner[node] = seq
    groups = collections.defaultdict(list)
    for s in decoded:
        groups[find(s)].append(s)
    expected = {s: min(members) for members in groups.values() for s in members}
    got = {r["msg_seq"]: r["group_seq"] for r in identity.posting_identity_groups(spark, folder).collect()}
    assert got == expected


def test_approx_hot_keys_bounds(spark, folder, decoded):
    counts = collections.Counter(r["key"] for r in decoded.values())
    n = sum(counts.values())
    got = {r["cache_key"]: r["est_share"] for r in sketches.approx_hot_keys(spark, folder).collect()}
    for k, c in counts.items():
        if c / n >= 0.01:
            assert k in got
        if c / n < 0.005:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k] / n) <= 0.1 * counts[k] / n


def test_approx_distinct_keys_within_five_percent(spark, folder, decoded):
    per_day = collections.defaultdict(set)
    for r in decoded.values():
        per_day[r["produced_at"].date()].add(r["key"])
    got = {r["day"]: r["approx_keys"] for r in sketches.approx_distinct_keys(spark, folder).collect()}
    assert set(got) == set(per_day)
    for day, keys in per_day.items():
        assert abs(got[day] - len(keys)) <= 0.05 * len(keys)


def test_title_model_quality(spark, folder, decoded):
    levels = {r["title"]: r["seniority"] for r in pq.read_table(os.path.join(folder, "title_levels.parquet")).to_pylist()}

    def norm(t):
        return " ".join(unicodedata.normalize("NFKC", t).split()).lower()

    by_norm = {norm(t): lv for t, lv in levels.items() if lv}
    got = {r["title"]: r["predicted"] for r in model.title_level_model(spark, folder).collect()}
    assert set(got) == {r["title"] for r in decoded.values() if r["title"] is not None}
    listed = [t for t in got if levels.get(t)]
    assert sum(got[t] == levels[t] for t in listed) >= 0.9 * len(listed)
    variants = [t for t in got if t not in levels and norm(t) in by_norm]
    if variants:
        assert sum(got[t] == by_norm[norm(t)] for t in variants) >= 0.8 * len(variants)


def test_encode_records_round_trip(spark, folder):
    archive = {r["archive_id"]: r for r in pq.read_table(os.path.join(folder, "posting_archive.parquet")).to_pylist()}
    for r in topic_reports.encode_records(spark, folder).collect():
        obj = json.loads(r["value"])
        src = archive[r["archive_id"]]
        assert set(obj) == set(bf.FIELDS)
        assert all(obj[f] == src[f] for f in bf.FIELDS)
        status, fields = bf.decode(r["value"])
        assert status == "ok" and fields["seniority"] == (src["seniority"] or 0)


def test_cache_key_history(spark, folder):
    log, _ = _cache_table(folder)
    hist = collections.defaultdict(list)
    for seq, k, level in log:
        hist[k].append((seq, level))
    got = {r["cache_key"]: r.asDict() for r in cache_reports.cache_key_history(spark, folder).collect()}
    assert set(got) == set(hist)
    for k, versions in hist.items():
        versions.sort()
        last = versions[-1][1]
        state = "deleted" if last is None else "zero" if last == 0 else "live"
        row = got[k]
        assert (row["versions"], row["tombstones"], row["zeros"], row["first_seq"], row["last_seq"], row["state"]) == (
            len(versions), sum(v is None for _, v in versions), sum(v == 0 for _, v in versions),
            versions[0][0], versions[-1][0], state,
        )


def test_audit_sample_size_and_repeatability(spark, folder):
    out_rows = postings.posting_run(spark, folder).output.count()
    first = {r["msg_seq"] for r in postings.audit_sample(spark, folder).collect()}
    again = {r["msg_seq"] for r in postings.audit_sample(spark, folder).collect()}
    assert first == again
    assert abs(len(first) - 0.01 * out_rows) <= 4 * (0.0099 * out_rows) ** 0.5
