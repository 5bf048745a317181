"""Vector search, URL rules, chat snapshots and revisits, on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest

from cachewise.llm import chats, metric_tree, revisits, url_filter


def test_vector_search_is_exact(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(700)]
    rows += [(700 + i, rows[5][1]) for i in range(20)]  # ties
    odd = [(800, None), (900, [1.0, None] * 4), (1000, [float("nan")] * 8), (1100, [float("inf")] * 8), (None, rows[0][1])]
    vectors = metric_tree.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in metric_tree.nearest_by_product(vectors.filter("id % 100 = 0"), vectors).collect()}
    whole = np.floor(np.array([v for _, v in rows]) * 1024).astype(int)
    ids, expected = np.array([i for i, _ in rows]), {}
    for q in range(0, 720, 100):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:10]
        expected |= {(q, k + 1): (int(ids[i]), int(score[i])) for k, i in enumerate(best)}
    assert got == expected


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 2], ids=["one part", "several parts"])
def test_url_rules(spark, max_filter_bytes):
    cases = {
        "http://A.org/x": ("a.org", "/x", "org/", "allow"),
        "https://www.example.org/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/15": ("example.org", "/en/15", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://b.com/de/?x": ("b.com", "/de/", "com/de/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(cases)
    pages = spark.createDataFrame([*enumerate(urls), (1, urls[1])], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules, max_filter_bytes=max_filter_bytes).collect()
    assert len(rows) == len(urls) + 1
    assert {urls[r.page_id]: tuple(r)[1:] for r in rows} == cases
    assert url_filter.judge_urls(pages, rules.limit(0), max_filter_bytes=max_filter_bytes).filter("verdict = 'allow'").count() == len(rows)


def test_long_rule_lists(spark):
    """Against a plain search for the longest fitting rule, on made-up hosts and paths."""
    rng = random.Random(3)
    hosts = [f"{a}{b}.test" for a in ("", "a.", "b.a.", "c.") for b in range(30)]
    rules = {(rng.choice(hosts), "/" + "x" * rng.randrange(3) + rng.choice(["", "/"])): rng.choice(["allow", "block"]) for _ in range(300)}
    urls = [(rng.choice(["", "w."]) + rng.choice(hosts), "/" + "x" * rng.randrange(4) + rng.choice(["", "/", "/y"])) for _ in range(2000)]
    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p) in enumerate(urls)], "page_id long, url string")
    table = spark.createDataFrame([(*rule, verdict) for rule, verdict in rules.items()], "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, table, otherwise="none", max_filter_bytes=150).collect()}
    for i, (host, path) in enumerate(urls):
        fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fitting, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        assert got[i] == (("".join(best), rules[best]) if best else (None, "none"))


def test_cascade_has_no_mistakes(spark):
    listed, universe = spark.range(0, 3000, 3).toDF("hash"), spark.range(3000).toDF("hash")
    cascade = url_filter.build_cascade(listed, universe)
    assert len(cascade.levels) > 1
    assert (cascade.contains(np.arange(3000)) == (np.arange(3000) % 3 == 0)).all()


def test_chat_snapshots(spark):
    log = {1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "b", 6: "a"}  # invented turns, one letter each
    turns = [(c, i, "user" if i % 2 == 0 else "assistant", x) for c, said in log.items() for i, x in enumerate(said)]
    turns += [turns[0], (7, 0, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rendered = {r.conv_id: r.text for r in chats.collapsed_chats(df).collect()}
    assert rendered.keys() == {2, 4, 5, 7}
    assert rendered[4] == "<|user|>\na\n<|assistant|>\nb\n<|user|>\nd\n"


def test_revisits(spark):
    def capture(i, url, day, status, tag=None, body=None, **headers):
        return i, url, datetime(2026, 1, day), status, ({"ETag": tag} if tag else {}) | headers, body

    rows = [
        capture(1, "http://www.A.test/x#top", 1, 200, '"1"', "old", Server="a", **{"Content-Length": "3"}),
        capture(2, "https://a.test:443/x", 2, 304, 'W/"1"', Server="b", **{"content-length": "0"}),
        capture(3, "http://a.test/x", 3, 200, '"2"', "new"),
        capture(4, "http://a.test/x", 4, 304, '"1"'),
        capture(5, "http://a.test/x", 5, 304),
        capture(6, "http://b.test", 1, 304, '"1"'),
        capture(7, None, 1, 304, '"1"'),
    ]
    rows += [capture(100 + i, "http://hot.test/", 1 + i % 28, 200 if i == 0 else 304, '"h"', "hot" if i == 0 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string")
    found = {r.record_id: r for r in revisits.resolve_revisits(df).collect()}
    assert {i: (r.outcome, r.refers_to, r.body) for i, r in found.items() if i < 100} == {
        2: ("resolved", 1, "old"), 4: ("changed", 3, None), 5: ("unverified", 3, "new"), 6: ("missing", None, None), 7: ("missing", None, None),
    }
    assert found[2].headers == {"etag": 'W/"1"', "server": "b", "content-length": "3"}
    assert all(r.body == "hot" for i, r in found.items() if i >= 100)
    assert len(found) == 5 + 299
