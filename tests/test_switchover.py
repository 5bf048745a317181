"""The levels of an application that asks posting by posting, against a model that does just that."""

from __future__ import annotations

import os
import random

import pytest

from cachewise.operators.cache import latest_per_key
from cachewise.plans import context, switchover


def _one_by_one(rows, entries, answers):
    """``{msg_seq: (level, had_entry)}`` for rows ``(msg_seq, key, own level, company, title, askable)``."""
    entries, out = dict(entries), {}
    for seq, key, own, company, title, askable in sorted(rows):
        had = key in entries
        level = entries.get(key, own)
        if level == 0 and askable:
            level = entries[key] = answers[company, title]
        out[seq] = (level or None, had)
    return out


def test_levels_follow_the_order_of_postings(spark):
    """Keys, levels and answers made up for the test; one key has a third of the postings."""
    rng = random.Random(9)
    keys = ["hot", *(f"k{i}" for i in range(120))]
    answers = {(f"c{c}", f"t{t}"): rng.choice([0, 0, 3, 5]) for c in range(4) for t in range(9)}
    entries = {k: rng.choice([0, 0, 4]) for k in keys[1:] if rng.random() < 0.5}
    rows = [
        (seq, "hot" if seq % 3 == 0 else rng.choice(keys), rng.choice([0, 0, 0, 2, -1]), *rng.choice(list(answers)), rng.random() < 0.7)
        for seq in rng.sample(range(9000), 1500)
    ]
    df = spark.createDataFrame(rows, "msg_seq long, cache_key string, seniority int, company string, title string, askable boolean")
    table = spark.createDataFrame(list(entries.items()), "cache_key string, seniority int")
    known = spark.createDataFrame([(*k, v) for k, v in answers.items()], "company string, title string, answer int")
    got = {r.msg_seq: (r.level, r.had_entry) for r in switchover.one_by_one_levels(df.repartition(4), table, known).collect()}
    assert got == _one_by_one(rows, entries, answers)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_over_the_topic(spark, data_root, scratch_dir, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("table folder not there")
    found = switchover.compare_applications(spark, folder, scratch_dir)
    changes = {r.msg_seq: (r.old_seniority, r.new_seniority) for r in found.changes.collect()}
    landed = {r.msg_seq: r for r in spark.read.parquet(f"{scratch_dir}/records").filter("decoded and detail != 'oversized'").collect()}
    ids = {r.msg_seq: r.request_id for r in context.keyed(spark, folder).select("msg_seq", "request_id").collect()}
    levels = {r.title: r.seniority if r.responds else 0 for r in spark.read.parquet(f"{folder}/title_levels.parquet").collect()}
    rows = [
        (s, r.cache_key, r.own_seniority, r.company, r.title, None not in (r.company, r.title, ids[s])) for s, r in landed.items()
    ]
    entries = {r.cache_key: r.seniority for r in latest_per_key(context.cache_log(spark, folder)).collect()}
    old = _one_by_one(rows, entries, {(r[3], r[4]): levels.get(r[4], 0) for r in rows})
    new = {s: r.seniority if r.outcome == "output" else None for s, r in landed.items()}
    assert changes == {s: (old[s][0], new[s]) for s in landed if old[s][0] != new[s]}
    assert changes
    written = {r.msg_seq: r for r in found.application.collect()}
    assert written.keys() == {s for s in old if old[s][0] is not None}
    assert all(r.seniority == old[s][0] and r.uuid == (None if old[s][1] else landed[s].uuid) for s, r in written.items())
