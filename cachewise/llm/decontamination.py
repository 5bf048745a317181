"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

Every benchmark item is cut into windows of ten consecutive words; an item with fewer
words is one window. The windows are the search patterns. A table gives for each block of
bytes how far the search may jump, so most of a clean document is never looked at; where
the jump is zero, the patterns that end in that block there are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.llm.batches import memory_returned, text_column, text_slices
from cachewise.operators.materialize import materialize
from cachewise.shipping import ensure_importable
from cachewise.sources.tables import read_table

WINDOW_WORDS = 10
#: Lower-cases A-Z, keeps digits, a-z and bytes of non-ASCII letters, and blanks the rest.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: Patterns are searched in classes of similar length, as the shortest of a class limits its jumps.
LENGTH_CLASSES = (1, 6, 12, 24)
SPANS = "array<struct<first:int,last:int,item:string>>"


def text_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def item_windows(text: str, size: int = WINDOW_WORDS) -> set[bytes]:
    """The patterns of one item: space-separated words with a space at both ends."""
    words = text_words(text)
    last = max(len(words) - size, 0) if words else -1
    return {b" %s " % b" ".join(words[i : i + size]) for i in range(last + 1)}


class PatternSearch:
    """Wu-Manber search for patterns of at least ``shortest`` bytes."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.shortest = m = min(map(len, patterns))
        self.block = b = max(1, min(10, m // 2))
        self.jump = m - b + 1
        self.shift: dict[bytes, int] = {}
        self.ending: dict[bytes, list[bytes]] = defaultdict(list)
        for p in patterns:
            for end in range(b, m + 1):
                piece = p[end - b : end]
                self.shift[piece] = min(self.shift.get(piece, self.jump), m - end)
            self.ending[p[m - b : m]].append(p)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """``(offset, pattern)`` of every occurrence."""
        at, end, block, jump, shift = self.shortest, len(text), self.block, self.jump, self.shift.get
        while at <= end:
            step = shift(text[at - block : at], jump)
            if step:
                at += step
                continue
            start = at - self.shortest
            for p in self.ending[text[at - block : at]]:
                if text.startswith(p, start):
                    yield start, p
            at += 1


def pattern_searches(patterns: list[bytes]) -> list[PatternSearch]:
    classes = defaultdict(list)
    for p in patterns:
        classes[max(c for c in LENGTH_CLASSES if c <= len(p))].append(p)
    return [PatternSearch(c) for c in classes.values()]


def _scan(items: list[tuple[str, str]], size: int):
    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners = defaultdict(list)
        for item, text in items:
            for p in item_windows(text, size):
                owners[p].append(item)
        searches = pattern_searches(list(owners))
        for batch in text_slices(batches, "text", 8 << 20):
            counts, spans = [], batch.column("spans").to_pylist()
            for found, text in zip(spans, text_column(batch, "text")):
                words = text_words(text.as_py())
                counts.append(len(words))
                line = b" %s " % b" ".join(words)
                for search in searches:
                    for start, p in search.find(line):
                        first = line.count(b" ", 0, start)
                        last = first + p.count(b" ") - 2
                        found.extend({"first": first, "last": last, "item": item} for item in owners[p])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns - 2)), pa.array(counts, pa.int64()),
                 pa.array(spans, batch.schema.field("spans").type)],
                names=batch.schema.names,
            )

    return run


def _item_blocks(benchmark: DataFrame, max_chars: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= max_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_spans(
    documents: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS, max_block_chars: int = 8 << 20
) -> DataFrame:
    """``(doc_id, text, n_words, spans)`` for every row of ``documents``.

    ``spans`` lists the occurrences of benchmark windows as ``(first, last, item)``: positions
    of the first and last word, from 0, and the item's id as text (empty where it is null).
    Null and wordless texts have no spans; items without words match nothing; repeated rows are
    treated alike; other columns are ignored. Items reach the tasks in blocks of
    ``max_block_chars`` characters, each block searched in a pass of its own over all documents,
    so any number of items fits in memory.
    """
    spark = documents.sparkSession
    ensure_importable(spark)
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    ).filter(F.col("text").isNotNull())
    out = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"))
    for number, block in enumerate(_item_blocks(items, max_block_chars)):
        out = (materialize(out) if number else out).mapInArrow(_scan(block, window_words), out.schema)
    # Without any item the words are still counted.
    return out if items.take(1) else out.mapInArrow(_scan([], window_words), out.schema)


def hit_words(spans: str = "spans"):
    """How many words lie in at least one span."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(acc["end"], s["first"] - 1))).cast("long").alias("n"),
            F.greatest(acc["end"], s["last"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, in which no benchmark window occurs.

    ``doc_id`` names a document: rows that share one go together if any of them is hit. Rows
    with a null ``doc_id`` are judged by their text."""
    spotted = benchmark_spans(documents, benchmark, **options).filter(F.size("spans") > 0)
    hit = spotted.select("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")).alias("null_text")).distinct()
    same = documents["doc_id"].eqNullSafe(hit["doc_id"]) & (
        documents["doc_id"].isNotNull() | (documents["text"] == hit["null_text"])
    )
    return documents.join(hit, same, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words and which benchmark items its passages repeat."""
    found = benchmark_spans(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item"])))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.transform("spans", lambda s: F.struct(s["first"], s["last"], s["item"])).alias("spans"),
    )
