"""Merkle manifests against a plain tree, on small rows made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cachewise.llm import merkle
from cachewise.operators.materialize import materialize


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    while len(nodes) > 1:
        nodes = [_digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _expected(rows):
    groups = {}
    for key, group, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    return subroots, _tree([subroots[g] for g in names])


def _rows(keys_of):
    return [(k, g, _digest(f"{g}{k}{i}")) for g, keys in keys_of.items() for i, k in enumerate(keys)]


@pytest.mark.parametrize("keys_of", [
    {"one": [5]},
    {None: range(3), "a": range(-70, 70), "é": [1 << 62, -(1 << 62), 0, 63, 64], "b": [7]},
    {"long": range(0, 9000, 2), "short": range(3)},
    {"a": [1, 1, 1, 2, None, None, 70], "b": [3]},
], ids=["one row", "odd keys", "two tiles", "repeated keys"])
def test_every_row_proves_the_root(spark, keys_of):
    rows = _rows(keys_of)
    subroots, root = _expected(rows)
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, lang string, leaf string, word string").repartition(3)
    found = merkle.manifest(materialize(df), group="lang", key="id", leaf="leaf")
    assert found.columns == ["id", "lang", "leaf", "word", "subroot", "root", "proof"]
    good = merkle.fold(F.col("leaf"), F.col("proof"))
    bad = merkle.fold(F.sha2("leaf", 256), F.col("proof"))
    got = found.select("lang", "leaf", "subroot", "root", good.alias("good"), bad.alias("bad")).collect()
    assert sorted(r.leaf for r in got) == sorted(leaf for *_, leaf in rows)
    for r in got:
        assert (r.subroot, r.root, r.good) == (subroots[r.lang], root, root)
        assert r.bad != root


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(1, None, "é")], "a long, b string, c string")
    got = row.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert got == _digest("1:1-2:é")


def test_no_rows(spark):
    none = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle.manifest(materialize(none), group="lang", key="id", leaf="leaf").count() == 0
