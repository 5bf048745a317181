"""The source mix on small rows made up for the test."""

from __future__ import annotations

import random
import re

from cachewise.llm.mixing import mix_sources


def _rows():
    rng = random.Random(5)
    rows = [(i, rng.choice(["b", "a", "é", None]), "w\t" * rng.randrange(60) + " \n x", "x") for i in range(600)]
    rows += [(600 + i, "hot", "one two  three", "x") for i in range(900)]
    return rows + [rows[0], rows[0], (None, "a", "no id", "x"), (9000, "a", None, "x"), (9001, "blank", " \n", "x")]


def test_sources_come_near_their_targets(spark):
    rows = _rows()
    size = {}
    for _, source, text, _ in rows:
        size[source] = size.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(size), 1.5 * sum(size.values())
    while True:  # what is over twice a source's size is shared again
        level = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if level * weight[s] >= 2 * size[s]}
        if not over:
            break
        target |= {s: 2 * size[s] for s in over}
        left -= sum(2 * size[s] for s in over)
        open_sources -= over
    target |= {s: level * weight[s] for s in open_sources}

    df = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    mixed = mix_sources(df.repartition(5)).collect()
    assert len(mixed) == len(rows)
    taken = {}
    for r in mixed:
        assert r.copies in (0, 1, 2)
        assert r.source_size == size[r.source] and abs(r.target - target[r.source]) < 1e-6
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    assert all(abs(taken[s] - target[s]) <= 31 for s in size)  # half of the longest text
    again = mix_sources(df.coalesce(1)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))


def test_larger_shares_only_add(spark):
    df = spark.createDataFrame([r[:3] for r in _rows()], "doc_id long, source string, text string").dropDuplicates(["doc_id"])
    small, large = ({r.doc_id: r.copies for r in mix_sources(df, share=s).collect()} for s in (0.3, 0.5))
    assert all(large[i] >= n for i, n in small.items())
    assert sum(large.values()) > sum(small.values())


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(none).count() == 0
