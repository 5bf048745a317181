"""Periodic runs against a search of every period, on small texts made up for the test."""

from __future__ import annotations

import random

import pytest

from cachewise.llm.periodic import without_periodic_runs


def _runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, period, length) for (start, length), period in found.items())


def _texts():
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "a a a a a", "A a a a a a a", "x\ty  " * 5 + "x"]
    for _ in range(250):
        kinds, size = rng.choice([1, 2, 3]), rng.randrange(1, 120)
        words = [rng.choice("abc"[:kinds]) for _ in range(size)]
        start, period = rng.randrange(size), rng.randrange(1, 14)
        for i in range(start + period, size):
            words[i] = words[i - period]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    long = [str(i) for i in range(3000)]
    return [*texts, " ".join(long[:700] * 5 + long), "spam " * 5000]


@pytest.mark.parametrize("tile_words", [32, 1 << 18], ids=["many tiles", "one tile"])
def test_runs_and_texts_without_them(spark, tile_words):
    texts = [*enumerate(_texts()), (6, _texts()[6]), (None, "b " * 9)]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, runs string").repartition(3)
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.text) for r in without_periodic_runs(df, tile_words=tile_words).collect())
    expected = []
    for i, text in texts:
        words = (text or "").split()
        runs = _runs(words)
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        expected.append((str(i), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(expected)
    assert sum(bool(runs) for _, runs, _ in expected) > 100


def test_no_documents(spark):
    assert without_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
