"""Operators on documents against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cachewise.llm import bpe, decontamination, packed_ids
from cachewise.operators.materialize import scratch_path

SCHEMA = "doc_id long, text string, ids string, n int"


def _words(rng, n):
    return [rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("lmnrst") + str(rng.randrange(30)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies with a few words changed, short, empty, odd and long ones."""
    rng = random.Random(3)
    rows = [None, "", "  \n ", "one", "One TWO three", "a b c d e", "A b  c\td\ne", "x\x00y  z \x1c \n\n w", "é É ß İ 中文 🙂 <|endoftext|>x"]
    for _ in range(6):
        base = _words(rng, rng.choice([8, 30, 60]))
        for changes in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy) + "\n" + "the same closing line in every text")
    return list(enumerate([*rows, " ".join(_words(rng, 30_000))]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(3)


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _similar(a, b):
    return bool(a) and bool(b) and 100 * len(a & b) >= 80 * len(a | b)


def test_benchmark_passages(spark, documents, texts):
    long = texts[-1][1].split()
    items = [(1, " ".join(long[500:530]).upper()), (2, "A B c"), (3, None), (4, "..."), (5, "not in any text at all, is it? No, it is not.")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_spans(documents, benchmark).withColumn("hit", decontamination.hit_words()).collect()}
    windows = {}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item, text in items:
        w = pattern.findall((text or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])] = str(item)
    for i, text in texts:
        w = pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, seen = set(), set()
        for p, item in windows.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit.update(range(k, k + len(p)))
                    seen.add(item)
        assert (found[i].n_words, found[i].hit, {s.item for s in found[i].spans}) == (len(w), len(hit), seen)
    blocks = decontamination.benchmark_spans(documents, benchmark, max_block_chars=5).withColumn("hit", decontamination.hit_words())
    assert {r.doc_id: r.hit for r in blocks.collect()} == {i: r.hit for i, r in found.items()}
    clean = decontamination.decontaminate(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.hit}


def test_word_table_encodes_like_the_library(documents, texts, tokenizers):
    definition = bpe.tokenizer_file("word_bpe_49k.json", tokenizers)
    library = bpe.load_tokenizer(definition)
    got = {r.doc_id: r for r in bpe.decode_documents(bpe.encode_documents(documents, definition, block_bytes=2000), definition).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_packed_files_give_back_the_ids(spark, documents, texts, tokenizers):
    definition = bpe.tokenizer_file("byte_bpe_50k.json", tokenizers)
    library = bpe.load_tokenizer(definition)
    folder = scratch_path(spark, "packed")
    files = packed_ids.write_ids(documents, folder, definition)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in packed_ids.read_ids(files, folder).collect()}
    start = 0
    for i, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i] == (start, ids)
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_bit_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint32)
    packed = packed_ids.pack_bits(ids, bits)
    assert len(packed) == 126 * bits
    assert (packed_ids.unpack_bits(packed, bits, len(ids)) == ids).all()


def test_digests(documents, texts, tokenizers):
    definition = bpe.tokenizer_file("word_bpe_49k.json", tokenizers)
    row = next(r for r in bpe.encoded_and_decoded(documents, definition).collect() if r.doc_id == 4)
    ids = bpe.load_tokenizer(definition).encode(texts[4][1], add_special_tokens=False).ids
    assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
