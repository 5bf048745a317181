"""Runs after a run, current postings and orders against plain-Python models."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from cachewise.plans import current, orders, postings, reruns
from test_enrich_postings import inputs


@pytest.fixture(scope="module")
def first(small):
    """The first run by the model: rows, cache table before and after it, levels, results."""
    _, _, rows, table, levels = inputs(small)
    resolved, _ = bf.enrich_rows(rows, table, levels)
    after = table | {k: level for k, how, level in resolved.values() if how == "service"}
    return rows, table, after, levels, resolved


def test_reprocessing_changes_only_what_came_before_an_answer(spark, small, first, scratch_dir):
    rows, _, after, levels, resolved = first
    second, _ = bf.enrich_rows(rows, after, levels)
    size = {i: len(json.dumps(f, ensure_ascii=False, separators=(",", ":")).encode()) + len(second[i][0].encode()) for i, f in rows}
    second = {i: v for i, v in second.items() if size[i] <= 1_048_576}
    expected = {(i, k, resolved[i][1], resolved[i][2], level) for i, (k, _, level) in second.items() if level not in (None, resolved[i][2])}
    assert {tuple(r) for r in reruns.reprocess_topic(spark, small, scratch_dir).collect()} == expected
    output = postings.run_records(spark, small, scratch_dir).filter("outcome = 'output'")
    assert {r.msg_seq: r.seniority for r in output.collect()} == {i: v[2] for i, v in second.items() if v[2] is not None}
    asked = spark.read.parquet(f"{scratch_dir}/calls").filter("batch_id = 1").collect()
    assert all(not r.seniority for r in asked)


def _assert_each_message_once(spark, root, rows):
    """Output and rejects together hold each decoded message once."""
    found = [r.msg_seq for r in spark.read.parquet(f"{root}/records").filter("decoded").select("msg_seq").collect()]
    assert sorted(found) == sorted(i for i, _ in rows)


def test_failed_postings_are_retried(spark, small, first, scratch_dir):
    rows, _, after, levels, resolved = first
    again, _ = bf.enrich_rows([(i, f) for i, f in rows if resolved[i][1] == "failed"], after, levels)
    assert {r.msg_seq: tuple(r)[1:] for r in reruns.reject_retry(spark, small, scratch_dir).collect()} == again
    _assert_each_message_once(spark, scratch_dir, rows)


def test_a_new_model_corrects_cached_levels(spark, small, first, scratch_dir):
    rows, table, _, levels, resolved = first
    answers = {}
    for _, f in sorted(rows, key=lambda r: r[0]):
        if None not in (f["company"], f["title"], bf.request_id(f["url"])):
            answers.setdefault(bf.key(f["company"], f["title"]), bf.service(levels, f["title"])[1])
    expected = {
        (i, k, level, answers[k]) for i, (k, how, level) in resolved.items()
        if how == "cache" and answers.get(k) and answers[k] != level
    }
    assert {tuple(r) for r in reruns.model_upgrade(spark, small, scratch_dir).collect()} == expected
    _assert_each_message_once(spark, scratch_dir, rows)


def test_current_postings(spark, small, first):
    _, table, _, levels, _ = first
    read = lambda name: pq.read_table(os.path.join(small, f"{name}.parquet")).to_pylist()
    records = {("archive", r["archive_id"], "", 0): {f: r[f] for f in bf.FIELDS} | {"seniority": r["seniority"] or 0} for r in read("posting_archive")}
    for r in read("posting_files"):
        line = r["line"].removeprefix("\ufeff").removesuffix("\r")
        status, fields = bf.decode(line) if line.strip() else ("blank", None)
        if status == "ok":
            records["files", r["file_modified"], r["file_path"].encode(), r["line_no"]] = fields
    for i, fields in first[0]:
        records["topic", i, "", 0] = fields
    resolved, _ = bf.enrich_rows(list(records.items()), table, levels)
    last = {}
    for place in sorted(records):
        if resolved[place][2] is not None and records[place]["uuid"] is not None:
            last[records[place]["uuid"]] = (place[0], resolved[place][0], resolved[place][2], records[place]["url"])
    got = current.current_postings(spark, small)
    assert {r.uuid: (r.source, r.cache_key, r.seniority, r.url) for r in got.collect()} == last


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_orders_share_answers_between_runs(spark, data_root, name):
    folder = os.path.join(data_root, name)
    nation = {r["c_custkey"]: r["c_nationkey"] for r in pq.read_table(f"{folder}/customer.parquet").to_pylist()}
    rows = pq.read_table(f"{folder}/orders.parquet").to_pylist()
    early = {r["o_orderkey"]: r["o_orderdate"] is not None and r["o_orderdate"].year < 1998 for r in rows}
    asked_first = {(r["o_custkey"], r["o_orderpriority"]) for r in rows if early[r["o_orderkey"]]}
    expected = {}
    for r in rows:
        pair = r["o_custkey"], r["o_orderpriority"]
        if None not in pair and nation.get(pair[0]) is not None:
            expected[r["o_orderkey"]] = (nation[pair[0]] + (pair[1] != "1-URGENT"), 1 if pair in asked_first else 2)
    assert {r.o_orderkey: (r.days, r.answered_in) for r in orders.enrich_orders(spark, folder).collect()} == expected


def test_reports_read_a_landed_run(spark, small, scratch_dir, monkeypatch):
    output = postings.enrich_postings(spark, small, scratch_dir).count()
    monkeypatch.setattr(postings, "posting_run", None)  # a new run would fail
    assert sum(r["rows"] for r in postings.level_distribution(spark, small, scratch_dir).collect()) == output
    assert sum(r.enriched for r in postings.company_coverage(spark, small, scratch_dir).collect()) == output


def test_landed_records_are_stored_small(spark, small, scratch_dir):
    current.current_postings(spark, small, scratch_dir)
    for table in ("records", "current"):
        files = [os.path.join(d, n) for d, _, names in os.walk(f"{scratch_dir}/{table}") for n in names if n.endswith(".parquet")]
        groups = [pq.ParquetFile(f).metadata for f in files]
        assert {m.row_group(0).column(0).compression for m in groups if m.num_row_groups} == {"ZSTD"}
