"""Find stretches of a text that repeat the same few words over and over, and cut them down to one.

A run is a stretch of words with a smallest period, several periods long. Periods are searched by
octave: for periods of P to 2P words, block starts lie every P words, and a run must hold a whole
block of 2P words that equals the block one period on. Texts are cut into overlapping tiles whose
length grows with the octave. In each tile, hashes find the equal blocks, and from the ends of each
row of blocks the match is extended to its first different word, as a Z-function does. Tiles know
nothing of each other: what they find are fragments, which are dealt out by text and period and
joined where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachewise.llm.batches import memory_returned, mix, text_column, text_slices
from cachewise.operators.materialize import materialize
from cachewise.shipping import ensure_importable

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, PERIODS = 6, 4
#: Words of a tile, if its octave doesn't ask for more.
TILE_WORDS = 1 << 18
#: An odd factor for hashes of word sequences, and its inverse modulo 2**64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``(words, number of words of each text)``; words are parted by white space in ASCII."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.not_equal(words, "")
    counts = np.diff(np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[offsets])
    return words.filter(real), counts


@lru_cache(maxsize=4)
def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _equal_blocks(sums: np.ndarray, powers: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of twice ``octave`` words that equal those one period on, for periods from ``octave`` to
    twice that: ``(start, end, period)`` of every unbroken row of blocks."""
    hashes = (sums[2 * octave :] - sums[: -2 * octave]) * powers[: len(sums) - 2 * octave]
    hashes = np.append(hashes, np.zeros(-len(hashes) % octave, np.uint64)).reshape(-1, octave)
    block, more = np.nonzero(hashes[1:] == hashes[:-1, :1])
    order = np.lexsort((block, more))
    block, more = block[order], more[order]
    new = np.ones(len(block) + 1, bool)
    new[1:-1] = (more[1:] != more[:-1]) | (block[1:] != block[:-1] + 1)
    return block[new[:-1]] * octave, block[new[1:]] * octave + 2 * octave, more[new[:-1]] + octave


def _widen(sums: np.ndarray, powers: np.ndarray, found: tuple, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """Both ends moved out, by less than a block, to the first words that differ."""
    start, end, period = found

    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return sums[b] - sums[a] == (sums[b + period] - sums[a + period]) * powers[period]

    step = octave
    low, high = start, end
    while step:
        at = np.maximum(low - step, 0)
        low = np.where((low >= step) & same(at, start), at, low)
        at = np.minimum(high + step, len(sums) - 1 - period)
        high = np.where((high + step <= at) & same(end, np.maximum(at, end)), at, high)
        step //= 2
    return low, high


def octave_fragments(codes: np.ndarray, octave: int, tile_words: int) -> list[np.ndarray]:
    """``[start, end, period]`` of stretches in which each word equals the one a period on, for
    periods from ``octave`` to twice that. What is longer than a tile comes in overlapping parts."""
    length = max(tile_words, 8 * octave)
    parts = []
    for at in range(0, len(codes), length):
        begin = max(0, at - octave)
        tile = codes[begin : at + length + 6 * octave]
        if len(tile) < PERIODS * octave:
            continue
        size = 1 << len(tile).bit_length()
        powers = _powers(STEP, size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tile * _powers(BACK, size)[: len(tile)])])
        found = _equal_blocks(sums, powers, octave)
        if len(found[0]):
            start, end = _widen(sums, powers, found, octave)
            parts.append(np.stack([start + begin, end + begin, found[2]]))
    return parts


def text_fragments(codes: np.ndarray, counts: np.ndarray, tile_words: int = TILE_WORDS) -> np.ndarray:
    """Rows ``[text, start, end, period]`` for texts whose word codes lie one after the other."""
    # Long texts come first, so that an octave reads only those that are long enough for it. A mark
    # of its own after each text keeps matches from reaching into the next.
    order = np.argsort(-counts, kind="stable")
    starts, counts = (np.cumsum(counts) - counts)[order], counts[order]
    marks = mix(np.arange(1, len(counts) + 1, dtype=np.uint64) * np.uint64(BACK))
    line = np.concatenate([np.append(codes[s : s + n], mark) for s, n, mark in zip(starts, counts, marks)])
    ends = np.cumsum(counts + 1)
    parts, octave = [np.zeros((3, 0), np.int64)], 1
    while top := int(np.searchsorted(-counts, -PERIODS * octave, side="right")):
        parts += octave_fragments(line[: ends[top - 1]], octave, tile_words)
        octave *= 2
    start, end, period = np.concatenate(parts, axis=1)
    text = np.searchsorted(ends, start, side="right")
    offset = (ends - counts - 1)[text]
    rows = np.stack([order[text], start - offset, end - offset, period])
    if len(line) <= tile_words:  # nothing is cut, so multiples of a stretch's least period can go
        rows = rows[:, np.lexsort((period, end + period, start))]
        key = np.stack([rows[0], rows[1], rows[2] + rows[3]])
        new = np.ones(rows.shape[1], bool)
        new[1:] = (key[:, 1:] != key[:, :-1]).any(axis=0)
        rows = rows[:, new]
    return rows


def _fragments(tile_words: int):
    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 * tile_words):
            words, counts = split_words(text_column(batch, "text"))
            coded = words.dictionary_encode()
            known = coded.dictionary.to_numpy(zero_copy_only=False)
            codes = mix(pd.util.hash_array(known))[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
            text, start, end, period = text_fragments(codes, counts, tile_words)
            owner = [batch.column(c).take(pa.array(text)) for c in ("doc_id", "text_id")]
            yield pa.RecordBatch.from_arrays(
                [*owner, pa.array(period), pa.array(start), pa.array(end)], names=["doc_id", "text_id", "period", "start", "end"]
            )

    return run


def _joined(fragments: DataFrame) -> DataFrame:
    """Fragments of a text and period that overlap or touch, joined."""
    keys = ["doc_id", "text_id", "period"]
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    numbered = fragments.distinct().withColumn("opens", opens).withColumn("part", F.sum("opens").over(order))
    return numbered.groupBy(*keys, "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))


@memory_returned
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 4 << 20):
        words, counts = split_words(text_column(batch, "text"))
        runs = pa.concat_arrays([batch.column("runs")])
        found = runs.flatten()
        owner = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(runs), 0).to_numpy())
        start, length, period = (found.field(n).to_numpy() for n in ("start", "length", "period"))
        first = (np.cumsum(counts) - counts)[owner] + start
        inside = np.zeros(len(words) + 1, np.int64)
        np.add.at(inside, first + period, 1)
        np.add.at(inside, first + length, -1)
        kept = np.cumsum(inside)[:-1] == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(counts)])]
        lines = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)).cast(pa.string()))
        text = pc.binary_join(lines, " ")
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), text], names=["doc_id", "runs", "text"])


def without_periodic_runs(documents: DataFrame, *, tile_words: int = TILE_WORDS) -> DataFrame:
    """``(doc_id, runs, text)`` for every row of ``documents``.

    ``runs`` has ``(start, period, length)``, in words counted from 0, of each stretch that repeats its
    first ``period`` words for at least four periods and six words, and that no neighbouring word
    continues; ``period`` is the least that fits. In ``text``, words are parted by one space, and each run
    is cut down to its first period. A text without runs has an empty list; a null text becomes the
    empty text. Repeated rows and a null ``doc_id`` stay as they are; other columns are ignored. Words are
    told apart by 64-bit hashes. ``tile_words`` is a power of two."""
    ensure_importable(documents.sparkSession)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    fragments = texts.mapInArrow(_fragments(tile_words), f"doc_id {kind}, text_id long, period long, start long, end long")
    length = F.col("end") - F.col("start") + F.col("period")
    long = _joined(fragments).withColumn("length", length).filter(
        F.col("length") >= F.greatest(F.lit(LEAST_WORDS), F.col("period") * PERIODS)
    )
    least = long.groupBy("doc_id", "text_id", "start", "length").agg(F.min("period").alias("period"))
    runs = materialize(
        least.groupBy(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    )
    # Texts with runs are a fixed share of the corpus, too many to broadcast at the sizes that matter.
    matched = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text"))
    found = texts.join(runs.hint("merge"), matched, "left").select("doc_id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "text")
    return found.mapInArrow(_cut, f"doc_id {kind}, runs {RUNS}, text string")
